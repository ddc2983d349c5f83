import base64
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm import chat, neighbours, warc

# Made up to hold every control string and escape of the chat template.
PARTS = ["", "\\", "\\\\", "### ", "#### x", "</turn>", "\\l", "\\\\l", "a\\h## ", "</turn></turn>", "x### y: z</turn>\n### assistant: no", "\\c ",
         "### ### ", "</turn", "\n", ": "]


def test_conversations_parse_back(spark):
    pairs = [(a, b) for a in PARTS for b in PARTS]
    rows = [(i, 0, a, b) for i, (a, b) in enumerate(pairs)] + [(-1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(PARTS)]
    rows += [(None, None, None, None)]
    rendered = chat.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in rendered.withColumn("turns", chat.parse(F.col("text"))).collect()}
    assert all([tuple(t) for t in found[i].turns] == [pair] for i, pair in enumerate(pairs))
    assert [tuple(t) for t in found[None].turns] == [("", "")]
    assert [t.text for t in found[-1].turns] == PARTS and len(found[-1].loss_spans) == len(PARTS) // 2
    plain = PARTS.index("</turn")
    span = found[-1].loss_spans[plain // 2]
    assert found[-1].text[span.start:span.start + span.length] == PARTS[plain]


def test_learned_text_comes_from_the_spans(spark):
    """The digest follows the spans, so a span that is off by one shows."""
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(PARTS)]
    rendered = chat.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    said = "".join(PARTS[1::2])
    expected = (len(said), hashlib.sha256(said.encode()).hexdigest())
    moved = F.transform("loss_spans", lambda s: F.struct((s["start"] + 1).alias("start"), s["length"].alias("length")))
    digests = [chat.digest(r).first() for r in (rendered, rendered.withColumn("loss_spans", moved))]
    assert [(d.loss_chars, d.loss_sha256) == expected for d in digests] == [True, False]


def test_archives_read_back_from_any_range(spark, scratch):
    rows = [(i, f"http://a/{i} x", os.urandom(20_000).hex() * (i % 4)) for i in range(80)]
    rows += [(100, None, "copy"), (101, "u", "copy"), (102, "u", None), (None, "u", "copy"), (100, None, "copy")]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    found = warc.read_archives(files, range_bytes=50_021).collect()
    assert len(found) == len(rows)
    by = {r.record_id: r for r in found}
    for page_id, url, html in rows[:82]:
        record, payload = by[f"urn:page:{page_id}"], (html or "").encode()
        assert (record.url, record.payload_bytes) == (url, len(payload))
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert (by["urn:page:101"].record_type, by["urn:page:101"].refers_to) == ("revisit", "urn:page:100")
    assert by["urn:page:102"].refers_to == "urn:page:0" and by["urn:page:"].record_type == "revisit"


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((900, 16)).astype(np.float32)
    x[100:400] = x[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [])]
    found = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).toPandas()
    x, hits = x.astype(float), 0
    for q in range(0, 900, 50):
        cosine = (x * x[q]).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (x[q] * x[q]).sum())
        cosine[q] = -2
        own = found[found.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own.score, cosine[own.vec_id])
        hits += len(set(np.lexsort((np.arange(900), -cosine.round(12)))[:5]) & set(own.vec_id))
    assert len(found) == 90 and hits >= 0.9 * 90
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert neighbours.search(few, F.col("vec_id") == 0).count() == 2
