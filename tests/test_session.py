from loglens.session import checkpoint_root, fresh_location


def test_fresh_locations_live_under_the_shared_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = fresh_location(spark, "x"), fresh_location(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert configured.rstrip("/").split("/")[-1] in root
