"""Real landing folders: a batch scan and a file stream that archives what it handled."""

import os

from pyspark.sql import functions as F

from caudal.operators import vendors as vd
from caudal.sources import exports as ex
from caudal.streaming import consumers as cs

# Made-up Sappel line and receipt for the tests.
LINE = "2024-01-31;x;SAP;A1;0;5;8;1;0;0;ok;0;0;0;0;0;0;0;1;0;60;1250;l;1200;l;2024-01-30;\n"


def make_folder(root):
    os.makedirs(os.path.join(root, "SAPPEL", "sub"), exist_ok=True)
    with open(os.path.join(root, "SAPPEL", "a.csv"), "w") as f:
        f.write(LINE)
    with open(os.path.join(root, "SAPPEL", "sub", "b.csv"), "w") as f:
        f.write(LINE + LINE)
    with open(os.path.join(root, "SAPPEL", "a.GP2"), "wb") as f:
        f.write(b"\x00\x01")


def test_scan_landing_and_decode(spark, tmp_path):
    root = str(tmp_path / "landing")
    make_folder(root)
    files = ex.scan_landing(spark, root)
    assert files.count() == 3
    assert ex.scan_landing(spark, root + "/SAPPEL/sub").count() == 1
    ok, _ = vd.sappel_records(files)
    assert ok.count() == 3


def test_file_stream_archives_handled_files(spark, tmp_path):
    root = str(tmp_path / "landing")
    archive = str(tmp_path / "leidos")
    make_folder(root)
    stream = cs.landing_file_stream(spark, root, archive).select("path", "length")
    out = str(tmp_path / "out")
    q = (
        stream.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert spark.read.parquet(out).count() == 3
    # A restart with the same checkpoint hands on nothing again.
    q = (
        cs.landing_file_stream(spark, root, archive).select("path", "length").writeStream.format("parquet")
        .option("path", out).option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert spark.read.parquet(out).select(F.countDistinct("path")).first()[0] == 3
    assert spark.read.parquet(out).count() == 3
