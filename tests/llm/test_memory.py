"""What a task holds at once doesn't grow with the number of texts."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark.core.rdd import PipelinedRDD

from aquaspark.llm.decontaminate import find_leaks
from aquaspark.llm.jaccard_join import SharedCounts
from aquaspark.llm.tables import BATCH_ROWS, written


def test_texts_go_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    rows = [r.n for r in written(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long"), "batch_sizes").collect()]
    assert sum(rows) == 5000 and max(rows) <= BATCH_ROWS
    assert spark.conf.get(name) == before


def test_shared_shingles_are_counted_in_blocks():
    counts = SharedCounts(size=6)
    for own in ([1, 2, 3], [2, 3, 4], [2, 5], [3, 6, 7, 8], [9]):
        counts.add(np.uint64(own))
    counts.count()
    # 2 and 3 are met twice in the first block, and once each in the next.
    assert dict(zip(counts.shared.tolist(), counts.n.tolist(), strict=True)) == {2: 3, 3: 3}


def test_workers_that_clean_texts_load_no_pandas():
    modules = ", ".join(f"aquaspark.llm.{m}" for m in ("quality", "jaccard_join", "repeated_text", "decontaminate"))
    loaded = subprocess.run([sys.executable, "-c", f"import sys, {modules}; print('pandas' in sys.modules)"], capture_output=True, text=True, check=True)
    assert loaded.stdout.strip() == "False"


def test_workers_that_pack_load_no_pandas():
    loaded = subprocess.run([sys.executable, "-c", "import sys, aquaspark.llm.packing; print('pandas' in sys.modules)"], capture_output=True, text=True, check=True)
    assert loaded.stdout.strip() == "False"


def test_leaks_are_found_without_a_second_kind_of_workers(spark, monkeypatch):
    """Python functions over RDDs run in workers of their own, which stay beside those that read texts."""

    def refused(*_, **__):
        raise AssertionError("a Python function over an RDD")

    monkeypatch.setattr(PipelinedRDD, "__init__", refused)
    item = "a made up question about the colour of seven small boats on a lake. they are green"
    documents = spark.range(2).selectExpr("id AS doc_id", f"if(id = 1, 'before it {item} and after', 'nothing of the kind stands here') AS text")
    benchmark = spark.range(1).selectExpr("id AS item_id", f"'{item}' AS text")
    assert [(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()] == [(1, 0)]
