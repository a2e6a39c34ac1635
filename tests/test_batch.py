import os

from claimlake.plans import layers
from claimlake.sources.files import export_named_csv
from golden import golden_sales


def test_failed_export_keeps_previous_file(spark, tmp_path):
    folder = str(tmp_path / "deliv")
    df = layers.bronze_layer(golden_sales(spark))
    export_named_csv(df, folder, "x.csv")
    before = open(os.path.join(folder, "x.csv")).read()
    bad = df.selectExpr("array(1) AS arr")  # arrays cannot be written as CSV
    try:
        export_named_csv(bad, folder, "x.csv")
    except Exception:
        pass
    assert os.listdir(folder) == ["x.csv"]
    assert open(os.path.join(folder, "x.csv")).read() == before


def test_empty_table_exports_a_header_only_file(spark, tmp_path):
    df = spark.createDataFrame([], "a int, b string")
    path = export_named_csv(df, str(tmp_path / "empty"), "e.csv")
    assert open(path).read().strip() == "a,b"
    assert os.listdir(str(tmp_path / "empty")) == ["e.csv"]


def test_delivery_to_another_file_system_than_the_checkpoint_folder(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.outbound.link./d", f"file://{tmp_path}")
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    for _ in range(2):
        export_named_csv(df, "viewfs://outbound/d/new/report", "r.csv")
    assert (tmp_path / "new/report/r.csv").read_text() == "a,b\n1,x\n"
    assert [f for f in os.listdir(tmp_path / "new/report") if not f.startswith(".")] == ["r.csv"]
