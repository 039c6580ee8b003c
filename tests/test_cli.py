import pytest

from saleclock.catalog import JOBS
from saleclock.cli import build_parser, main
from saleclock.operators.reshape import get_shuffle_partitions
from saleclock.operators.skew import compute_slice_threshold
from saleclock.session import (
    BYTES_PER_SHUFFLE_PARTITION,
    scale_shuffle_partitions,
    enable_shuffle_sizing,
)
from tests import worked
from tests.builders import write_tables
from tests.compare import sorted_tuples


def test_help_lists_every_job_with_description():
    help_text = " ".join(build_parser().format_help().split())
    for name, job in JOBS.items():
        assert f"{name} {job.__doc__.split()[0]}" in help_text


@pytest.mark.usefixtures("spark")
def test_reports_missing_tables_without_traceback(tmp_path, capsys):
    assert main(["top_tags", str(tmp_path)]) == 1
    assert "game_tags" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_unpublished_build_exits_with_error(tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "data", game_history=worked.HISTORY)
    assert main(["build_analysis_tables", data_dir, "--out-dir", out_dir]) == 1


def test_shuffle_partitions_scale_to_largest_input_unless_configured(spark):
    session = spark.newSession()
    enable_shuffle_sizing(session)
    scale_shuffle_partitions(session, lambda: 1000 * BYTES_PER_SHUFFLE_PARTITION)
    assert get_shuffle_partitions(session) == 8
    session.conf.unset("spark.sql.shuffle.partitions")
    enable_shuffle_sizing(session)
    scale_shuffle_partitions(session, lambda: 1000 * BYTES_PER_SHUFFLE_PARTITION)
    scale_shuffle_partitions(session, lambda: 1)
    assert get_shuffle_partitions(session) == 1000
    scale_shuffle_partitions(session, lambda: 100 * 10**12)
    assert get_shuffle_partitions(session) == 65_536


def test_slice_threshold_is_capped_for_large_inputs():
    assert compute_slice_threshold(10**6, 8) == 100_000
    assert (
        compute_slice_threshold(10**13, 65_536)
        == compute_slice_threshold(10**14, 65_536)
        == 5_000_000
    )
