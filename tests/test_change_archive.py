"""The change archive: its files are merged while the stream goes on, and no message is lost or doubled."""

import json

from pyspark.sql import functions as F

from conftest import tables_dir
from mercalake.operators import cdc as C
from mercalake.session import run_folder
from mercalake.sources.lake import Lake
from mercalake.sources.tables import read_source
from mercalake.streaming import change_archive as A


def _messages(rows, before="before", after="after"):
    """Messages by their place in the stream, with their images parsed."""
    found = [(r.topico, r.particao, r.deslocamento, r.op, r.lsn, *(None if v is None else json.loads(v) for v in (r[before], r[after]))) for r in rows]
    return sorted(found, key=lambda m: m[:3])


def test_files_are_merged_between_batches_and_batches_that_run_again_add_nothing(spark):
    folder, source = tables_dir("sf0.001"), run_folder(spark, "messages")
    lake = Lake(spark, run_folder(spark, "archive"), "archive_test_", file_format="json")
    messages = read_source(spark, folder, "cdc_vendas")

    def run(parts, progress="progress"):
        for i in parts:
            messages.where(F.pmod("deslocamento", F.lit(4)) == i).coalesce(1).write.parquet(f"{source}/part={i}")
        stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", "1").parquet(source + "/*")
        query = A.start_landing(stream, lake, f"{lake.root}/{progress}")
        query.awaitTermination()
        assert query.exception() is None

    stored = lambda: _messages(lake.read(*A.ARCHIVE).withColumns({c: F.to_json(c) for c in ("before", "after")}).collect())
    expected = lambda parts: _messages(C.envelope_rows(messages.where(F.pmod("deslocamento", F.lit(4)).isin(parts))).collect(), "before_json", "after_json")

    run([0, 1, 2])
    assert A.files_by_day(lake).where("n_files > 1").count() > 10
    A.merge_files(lake, max_records=4)
    for r in A.files_by_day(lake).collect():
        assert r.largest <= 4 and r.n_files == -(-r.n_messages // 4)
    assert stored() == expected([0, 1, 2])

    files = lambda: sorted(lake.read(*A.ARCHIVE).inputFiles())
    before = files()
    A.merge_files(lake, max_records=4)
    assert files() == before

    run([3])
    assert stored() == expected([0, 1, 2, 3])
    run([], "progress_lost")
    assert stored() == expected([0, 1, 2, 3])
