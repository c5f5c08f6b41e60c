"""Personal data against the plain patterns. All names, numbers and addresses are made up."""

import re

from pyspark.sql import functions as F

from clickwave.llm.personal_data import _occurrences, redact, span_list, with_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "a@b.c_x@d.e é x@y.z", "1.2.3.4.5.6.7.8 1.2.3 999.1.1.1 001.002.003.0004", "\U0001f600 a@b.co 1.2.3.4",
    "call +1 (555) 555-5657 or pay 4111 1111 1111 1111, not 4111-1111-1111-1112", "7" * 50_000, "+1" + "(" * 5000,
]


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 13 <= len(digits) <= 19 and doubled % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_base_spans_match_the_plain_patterns(spark):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    found = with_personal_data(table).select("doc_id", span_list(F.col("__base")).alias("spans"))
    for row in found.collect():
        text = TEXTS[row.doc_id] or ""
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert row.spans == ",".join(want)
    assert with_personal_data(table.where("doc_id < 0")).count() == 0


def test_contexts_find_unseen_identifiers_and_leave_others_alone(spark):
    texts = [f"Write to member name{i}@mail.example today" for i in range(20)]
    texts += ["Write to member jo.2024.doe today", "released in version 2024.10.01 today"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in redact(table).collect()}
    assert clean[0] == clean[20] == "Write to member [email] today"
    assert clean[21] == texts[21]


def test_learnt_identifiers_lead_to_further_contexts(spark):
    """Accounts learnt next to e-mail addresses make known a context without any address."""
    texts = [f"Write to member name{i}@mail.example today" for i in range(60)]
    texts += [f"{start} user.{i}.doe today" for i in range(6) for start in ("Write to member", "Seen by account")]
    texts += ["Write to member root@intranet today", "Seen by account other.77.doe today"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in redact(table).collect()}
    assert clean[72] == "Write to member [email] today"
    assert clean[73] == "Seen by account [email] today"


def test_a_common_context_is_joined_as_one_count(spark):
    texts = spark.createDataFrame([("Write to us. Write  to them, write",), ("to write to",), ("",)] * 50, "text string")
    contexts = spark.createDataFrame([("write to",), ("to them,",), ("never seen",)], "context string")
    found = _occurrences(texts, contexts)
    assert {r.context: r.occurs for r in found.collect()} == {"write to": 150, "to them,": 50}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Aggregate") < plan.index("Generate explode")
