"""Written reports and dumps give back every text as it was."""

import os

from pyspark.sql import functions as F

from slotlens.operators import report as R
from slotlens.plans import report_files
from slotlens.sources import dump as D
from slotlens.sources import tables
from stored_tables import sf_dir

# Made-up texts that are easily changed on the way through a file.
TEXTS = [" padded ", "\ttab\t", 'quote " and ""', "comma, and ;", "back\\slash\\", "a\nb", "a\r\nb", "c\rd", "\\", '"', "", None,
         "NULL", "null", "'single'", "\\n", "\\'", "100%_x", "名称【一】", " ", "# no comment", "\\N", "end\\\""]


def test_a_report_survives_its_file(spark, scratch_dir):
    rows = [(k + 1, *[TEXTS[(k * 7 + c) % len(TEXTS)] for c in range(8)]) for k in range(300)]
    df = spark.createDataFrame(rows, "row_no long, " + ", ".join(f"{c} string" for c in R.REPORT_TEXT_COLUMNS))
    path = os.path.join(scratch_dir, "csv")
    report_files.write_report(df.repartition(7), path)
    found = sorted(map(tuple, report_files.read_report(spark, path).collect()))
    assert found == [(n, *[t or "" for t in texts]) for n, *texts in rows]


def test_rows_are_numbered_across_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "files")
    spark.range(1000).repartitionByRange(12, "id").sortWithinPartitions("id").selectExpr("cast(id as string) as line").write.option(
        "maxRecordsPerFile", 30).text(path)
    found = report_files.numbered(spark.read.text(path)).collect()
    assert {r.row_no: r.value for r in found} == {k + 1: str(k) for k in range(1000)}


def test_a_dump_restores_every_row(spark, scratch_dir):
    facts = tables.slot_metrics(spark, sf_dir("0.001"))
    made_up = spark.createDataFrame(
        [(10**9 + k, "x", f"p{k}", text, None, text, "1", text, None, k) for k, text in enumerate(TEXTS)], facts.schema)
    facts = facts.unionByName(made_up)
    path = os.path.join(scratch_dir, "dump")
    report_files.write_dump(facts, path)
    lines = report_files.numbered(spark.read.text(path), "line_no").withColumnRenamed("value", "line")
    restored = D.dump_rows(lines).orderBy("line_no").select(*facts.columns).collect()
    assert restored == facts.orderBy("id").collect() and D.dump_rejects(lines).isEmpty()
    exported = report_files.dump_export(spark, sf_dir("0.001"))
    assert exported.columns == ["id", "line"] and exported.filter(~F.col("line").contains(F.col("id").cast("string"))).isEmpty()
