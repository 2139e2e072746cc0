"""Test the command-line interface."""

import pytest

from creditloom import cli


@pytest.mark.parametrize(
    "arguments", ["feature_matrix in", "feature_importance in --settings x=1"]
)
def test_rejects_missing_output_dir_or_unknown_setting(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments.split())
