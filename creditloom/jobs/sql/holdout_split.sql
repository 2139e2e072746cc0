SELECT seed, sk_id_curr, target,
       ('0x' || md5(seed || ':' || sk_id_curr)[:8])::BIGINT / 2 ** 32 < 0.25 AS is_valid
FROM ${application_clean}, (VALUES (0), (1)) AS seeds(seed)
WHERE dataset = 'train'
