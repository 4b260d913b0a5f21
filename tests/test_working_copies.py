from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rollbook.session import materialize, working_copies


def write_working_copy(spark, cleanup_stack: ExitStack | None = None) -> Path:
    df = materialize(spark.range(1, numPartitions=1), "copy", cleanup_stack)
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_context_exit_removes_only_its_own_working_copies(spark):
    preexisting_dir = write_working_copy(spark)
    with ExitStack() as cleanup_stack, working_copies():
        outer_dir = write_working_copy(spark)
        with working_copies():
            inner_dir = write_working_copy(spark)
            stack_owned_dir = write_working_copy(spark, cleanup_stack)
        assert (
            outer_dir.exists() and stack_owned_dir.exists() and not inner_dir.exists()
        )

    assert preexisting_dir.exists() and write_working_copy(spark).exists()
    assert not outer_dir.exists() and not stack_owned_dir.exists()


def test_context_removes_working_copies_on_exception(spark):
    with pytest.raises(RuntimeError), working_copies():
        copy_dir = write_working_copy(spark)
        raise RuntimeError

    assert not copy_dir.exists()
