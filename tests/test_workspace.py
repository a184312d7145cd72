from types import SimpleNamespace

import pytest
from tickerloom.steps import run_concurrently
from tickerloom.workspace import resolve_output_folder, shared_folder, staged


def mock_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Return a minimal mock of a cluster SparkSession for resolving directories and databases."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_intermediate_output_uses_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})

    assert resolve_output_folder(session, "trades").startswith("hdfs:///shared/trades-")
    assert resolve_output_folder(session, "trades") != resolve_output_folder(
        session, "trades"
    )
    assert resolve_output_folder(session, "trades", "hdfs:///mine") == "hdfs:///mine"


@pytest.mark.parametrize("choose, setting", [(shared_folder, "checkpoint.dir")])
def test_cluster_does_not_fall_back_to_local_storage(choose, setting):
    with pytest.raises(ValueError, match=setting):
        choose(mock_cluster_session({}))


def test_staged_rows_are_read_from_shared_folder(spark):
    application_folder = shared_folder(spark).rpartition("/")[2]

    assert all(
        application_folder in path
        for path in staged(spark.range(5), "numbers").inputFiles()
    )


def test_concurrent_steps_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("purpose", "nightly")

    results = run_concurrently(
        spark, dict.fromkeys("ab", lambda: context.getLocalProperty("purpose"))
    )

    assert results == {"a": "nightly", "b": "nightly"}
