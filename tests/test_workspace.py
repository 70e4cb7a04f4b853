from types import SimpleNamespace

import pytest

from eventdock.session import defaulted, overridden
from eventdock.workspace import new_run_folder, get_shared_folder


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_each_run_gets_unique_folder_under_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first = new_run_folder(cluster_session, "job")
    second = new_run_folder(cluster_session, "job")
    assert first != second
    assert first.startswith("hdfs:///shared/eventdock/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {}))


def test_local_session_reuses_shared_folder():
    local_session = make_fake_session("local[2]", {})
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_spark_conf_is_restored_even_after_exception(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(ZeroDivisionError), overridden(
        spark, {set_key: "3", unset_key: "3"}
    ):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("3", "3")
        raise ZeroDivisionError
    with defaulted(spark, {set_key: "3", unset_key: "3"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)
