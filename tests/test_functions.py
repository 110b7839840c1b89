from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedwright.functions import conditional_key, fold, json_scalar, json_scalars, legacy_epoch_datetime, epoch_datetime
from feedwright.functions import parse_document, strip_bom, to_boolean

VALIDITY = [
    ('{"a":1}', True), ("[1,2]", True), ('  {"a":1}  ', True), ('\t{"a":1}\n', True), ("[]", True),
    ('{"a":1} x', False), ("42", False), ("null", False), ("", False), ("{'a':1}", False),
    ('{"a":1,"a":2}', False), ('{"a":{"b":1,"b":2}}', False), ('{"a":1},{"b":2}', False),
    ('{"a":1,}', False), ('{"_id":{"$oid"', False), ('"text"', False), ("[null]", True), ("[1] [2]", False),
    # A stray bracket closes an array of one line early, as the last line of a file exported as one array has it.
    ('{"a":1}]', False), ('{"a":1}] junk', False), ("[1]]", False), ('{"a":1}],[2', False), ('{"a":1}]{"b":2}', False),
]


def test_line_validity(spark):
    df = spark.createDataFrame(VALIDITY, "t string, expected boolean")
    got = df.select("expected", parse_document(F.col("t")).isNotNull().alias("valid")).collect()
    assert [r.valid for r in got] == [r.expected for r in got]


def test_bom_removed_once(spark):
    df = spark.createDataFrame([("﻿{}",), ("﻿﻿{}",), ("{}",)], "t string")
    assert [r[0] for r in df.select(strip_bom("t")).collect()] == ["{}", "﻿{}", "{}"]


def test_scalars_follow_json_value(spark):
    doc = ('{"_id":{"$oid":"x"},"o":{"a":1},"l":[1],"n":null,"s":"{x","b":true,"d":1.50,"long":"'
           + "y" * 4001 + '"}')
    df = spark.createDataFrame([(doc,)], "t string").select(F.parse_json("t").alias("d"))
    paths = ["$._id['$oid']", "$.o", "$.l", "$.n", "$.s", "$.b", "$.d", "$.missing", "$.long"]
    row = df.select(*[json_scalar(F.col("d"), p).alias(str(i)) for i, p in enumerate(paths)]).first()
    assert list(row) == ["x", None, None, None, "{x", "true", "1.5", None, None]
    uncapped = df.select(json_scalar(F.col("d"), "$.long", max_chars=None)).first()[0]
    assert len(uncapped) == 4001


RECORD_DOCS = [
    '{"_id":{"$oid":"x"},"o":{"a":1},"l":[1],"n":null,"s":"{x","b":true,"d":1.50,"c":{"$id":{"$oid":"p"}}}',
    '{"_id":"flat","o":"[not a list","l":{"a":[]},"s":["x"],"b":"TRUE","d":"1.50","c":{"$id":7}}',
    '{"_id":{"$OID":"case"},"S":"upper","long":"' + "z" * 4001 + '"}',
    '[{"_id":{"$oid":"inside a list"}}]',
    '{}',
]


def test_scalars_read_together_equal_scalars_read_one_by_one(spark):
    paths = {"id": "$._id['$oid']", "id_text": "$._id", "o": "$.o", "l": "$.l", "n": "$.n", "s": "$.s",
             "b": "$.b", "d": "$.d", "cpg": "$.c['$id']['$oid']", "missing": "$.missing.deeper",
             "long": "$.long", "id_clash": "$._id.x"}
    df = spark.createDataFrame([(d,) for d in RECORD_DOCS], "t string").select(F.parse_json("t").alias("d"))
    together = json_scalars(F.col("d"), paths)
    got = df.select(*[together[n].alias(n) for n in paths]).collect()
    want = df.select(*[json_scalar(F.col("d"), p).alias(n) for n, p in paths.items()]).collect()
    assert got == want
    assert got[0]["id"] == "x" and got[0]["cpg"] == "p" and got[1]["id_text"] == "flat"


DATE_VECTORS = [
    (0, datetime(1970, 1, 1), datetime(1970, 1, 1)),
    (1609459200000, datetime(2021, 1, 1), datetime(2021, 1, 1, 0, 0, 18, 627000)),
    (1609545600000, datetime(2021, 1, 2), datetime(2021, 1, 2, 0, 0, 18, 630000)),
    (1609687444800, datetime(2021, 1, 3, 15, 24, 4, 800000), datetime(2021, 1, 3, 0, 0, 18, 630000)),
    (None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_date_vectors_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(v[0],) for v in DATE_VECTORS], "ms bigint")
        got = df.select(epoch_datetime("ms"), legacy_epoch_datetime("ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r[0], r[1]) for r in got] == [(v[1], v[2]) for v in DATE_VECTORS]


def test_booleans_and_folding(spark):
    df = spark.createDataFrame([("true",), ("FALSE",), ("yes",), ("1",), (None,)], "t string")
    assert [r[0] for r in df.select(to_boolean("t")).collect()] == [True, False, None, None, None]
    df = spark.createDataFrame([("ABC ",), (" abc",), ("Ábc",)], "t string")
    assert [r[0] for r in df.select(fold("t")).collect()] == ["abc", " abc", "ábc"]


def test_conditional_key_is_not_a_fallback(spark):
    df = spark.createDataFrame([("USER_FLAGGED", None, "0400"), ("user_flagged ", "0300", "0100"),
                                (None, "0300", "0100")], "reason string, flagged string, printed string")
    got = [r[0] for r in df.select(conditional_key("reason", "USER_FLAGGED", "flagged", "printed")).collect()]
    assert got == [None, "0300", "0100"]
