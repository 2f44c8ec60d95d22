import os

from kneelab import session


def test_only_a_single_machine_session_may_go_without_a_shared_folder():
    assert session.single_machine("local[8]") and session.single_machine("local")
    for master in ("local-cluster[3,2,1024]", "yarn", "spark://host:7077", "k8s://https://host"):
        assert not session.single_machine(master)


def test_remove_work_dirs_deletes_what_was_made_and_nothing_else(spark):
    session.remove_work_dirs(spark)
    kept = session.checkpoint_root(spark) + "/not-made-here"
    os.makedirs(kept, exist_ok=True)
    df = session.materialize(spark, spark.range(5), "cleanup_test")
    folder = df.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
    assert df.count() == 5 and os.path.isdir(folder)
    assert session.remove_work_dirs(spark) == 1
    assert not os.path.exists(folder) and os.path.isdir(kept)
