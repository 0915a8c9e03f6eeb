"""The rules of small operators, each with rows that break if the rule does."""

import datetime as dt
import json

import pytest

from caudal.operators import messages as mg
from caudal.operators import sinks as sk
from caudal.plans import messages as pm
from caudal.sources.exports import scan_exports
from conftest import landing, message_log


def test_scan_lists_one_level_or_all(spark):
    files = landing(spark, [("/landing/a.txt", "﻿á", 1), ("/landing/x/a.txt", b"a\xffb", 1), ("/landing/x/y/c", "", 1), ("/landing2/a.txt", "no", 1), ("/landing/x/copy", b"a\xffb", 1)])
    listed = lambda *how: {r["path"]: (r["file_name"], r["content"]) for r in scan_exports(files, *how).collect()}
    everything = {"/landing/a.txt": ("a.txt", "﻿á"), "/landing/x/a.txt": ("a.txt", "a�b"), "/landing/x/y/c": ("c", ""), "/landing/x/copy": ("copy", "a�b")}
    assert listed("/landing") == listed("/landing/") == everything
    assert listed("/landing", False) == {"/landing/a.txt": everything["/landing/a.txt"]}
    assert set(listed("/landing/x", False)) == {"/landing/x/a.txt", "/landing/x/copy"}


def test_inferred_columns_are_the_union_of_all_messages(spark):
    texts = ['{"a": 1}', 'noise{"b": {"c": "x"}, "a": null}', '{"a": 2.5, "d": [1]}', "broken", '{"e": ']
    rows = mg.infer_messages(message_log(spark, [("t", t) for t in texts] + [("other", '{"z": 1}')]), "t").orderBy("offset").collect()
    assert [set(r.asDict()) for r in rows] == [{"partition", "offset", "a", "b", "d"}] * 3
    assert [float(r["a"]) if r["a"] is not None else None for r in rows] == [1.0, None, 2.5] and rows[1]["b"]["c"] == "x"


def test_payloads_lose_only_what_precedes_them(spark, tmp_path):
    message_log(spark, [("t", 'x﻿{"a": "{"} tail'), ("t", "{cut"), ("t", "no brace"), ("t", "")]).write.parquet(f"{tmp_path}/meter_messages.parquet")
    landing(spark, [("/a.xml", "﻿<r/>", 1), ("/b.txt", "﻿text", 1), ("/c.xml", " ﻿<r/>", 1)]).write.parquet(f"{tmp_path}/export_files.parquet")
    found = {r["source_id"]: (r["kind"], r["payload"]) for r in pm.clean_payloads(spark, str(tmp_path)).collect()}
    assert found == {"t:0:0": ("json", '{"a": "{"} tail'), "t:0:1": ("json", "{cut"), "/a.xml": ("xml", "<r/>"), "/b.txt": ("xml", "﻿text"), "/c.xml": ("xml", " ﻿<r/>")}
    assert {(r["source_id"], r["reason"]) for r in pm.clean_payload_rejects(spark, str(tmp_path)).collect()} == {("t:0:2", "no_brace"), ("t:0:3", "no_brace")}


def test_a_failing_sink_fails_the_batch_after_all_were_tried(spark):
    batch, seen = spark.range(5), []

    def broken(rows):
        seen.append("broken")
        raise OSError("made up for the test")

    sinks = [("first", broken), ("second", lambda rows: seen.append(rows.count()))]
    with pytest.raises(RuntimeError, match="first: OSError"):
        sk.fan_out(batch, sinks)
    assert seen == ["broken", 5] and not batch.is_cached
    assert sk.fan_out(batch, sinks, fail_batch=False) == [("first", 0, False), ("second", 5, True)]
