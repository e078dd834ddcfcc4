import glob
import os

import corpus_pipeline
from cohortcast.sinks.fs import checkpoint_root


def test_every_stage_works_on_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and set(left) <= ids and len(set(left)) == len(left), name
        ids = set(left)
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_run_keeps_only_the_results_of_stages(spark, odd_dir, scratch):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/cohortcast/*"))
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(150).selectExpr("*", "'x' AS label", "1 AS id", "2 AS _id")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{odd_dir}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    left = sorted(os.path.basename(p).rsplit("-", 1)[0] for p in set(glob.glob(f"{root}/cohortcast/*")) - before)
    assert left == sorted(name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES)
    assert packed.count() > 0
