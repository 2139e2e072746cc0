SELECT n_folds, sk_id_curr, target,
       (floor(('0x' || md5('55:' || sk_id_curr)[:8])::BIGINT / 2 ** 32 * n_folds) + 1)::INT AS fold
FROM ${application_clean}, (VALUES (5), (10)) AS sizes(n_folds)
WHERE dataset = 'train'
