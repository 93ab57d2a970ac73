"""Jobs on vectors, conversations and pages, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.llm import chat_format, html_extract, topk_search, warc


def test_top_k_equals_full_sorting(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", 16)
    rng = np.random.default_rng(0)
    vectors = {i: rng.integers(-2, 3, 5).tolist() for i in range(60)}
    odd = [(100, None), (101, [1, None, 2, 3, 4]), (None, [1, 1, 1, 1, 1]), (3, vectors[3])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "id long, weights array<bigint>")
    found = topk_search.top_k(rows.where("id % 5 = 0"), rows, 4).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 60, 5):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:4]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert [tuple(r) for r in found] == expected
    assert topk_search.top_k(rows.where("false"), rows, 4).isEmpty() and topk_search.top_k(rows, rows.where("false"), 4).isEmpty()


def test_vectors_with_bad_components_take_no_part(spark):
    vectors = [(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [None, 1.0])]
    found = topk_search.integer_weights(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in found.collect()] == [(1, [32, -1])]


#: Made up: texts that look like control strings, partly escaped already.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "user", r"<\/s> <\\|im_end|>"), (1, 2, "assistant", "<|im_next|>\n<<SYS>>é"),
    (1, 2, "assistant", ""), (1, None, None, None), (2, 0, "we<|im_end|>ird\n%0A", "x"), (None, 0, "assistant", "<"), (None, 1, "assistant", "|im_end|>\n"),
]


def test_conversations_read_back_unchanged(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns)
    read = formatted.select("conv_id", chat_format.read_turns(formatted.text).alias("t"), chat_format.read_loss_texts(formatted.text, formatted.loss_spans).alias("l"), "text")
    for row in read.collect():
        own = sorted((t for t in TURNS if t[0] == row.conv_id), key=lambda t: (-1 if t[1] is None else t[1], t[2] or "", t[3] or ""))
        assert [tuple(t) for t in row.t] == [(t[2] or "", t[3] or "") for t in own]
        assert row.l == [t[3] for t in own if t[2] == "assistant"]
        assert "</s>" not in row.text and "[INST]" not in row.text
    assert chat_format.format_conversations(turns.where("false")).isEmpty()


HTML = """<html><head><title>t</title><script>var x="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<article><h1>A &amp; B</h1><p>First<b> bold<br>line<p>Second\n  part</article><![if x]><footer>&copy; me</footer>"""


def test_leaf_blocks_of_broken_markup():
    blocks = html_extract.leaf_blocks(HTML)
    assert [b.text for b in blocks] == ["Home", "A & B", "First bold line", "Second part", "© me"]
    assert blocks[2].path == blocks[3].path == ("html", "body", "article", "p")
    assert html_extract.leaf_blocks(None) == html_extract.leaf_blocks("<![CDATA[") == []


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>one<svg viewBox=x><title>t</title><g><path d=y><text>no</text></g></svg>two</p><p>three", ["onetwo", "three"]),
        ("<p>one <svg/>two</p><div>three</div>", ["one two", "three"]),
        ("<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn><mspace/><annotation>x=1</annotation></math> holds</p>", ["so x=1 holds"]),
        ("<p>one<script>if (a < b) '<p>'</script> two<style>p {}</style><p>three", ["one two", "three"]),
        ("<p>pick <select><option>a<option>b</select>one<noscript><div>no</div></noscript></p>", ["pick one"]),
        ("<div>a<svg><g><p>b</p></div><svg><foreignObject><div>no</div></foreignObject></svg>c", ["a", "b", "c"]),
        ("<p>a<br>b <b>c<template><p>no</p><br></template>d</b></p>", ["a b cd"]),
    ],
)
def test_drawings_formulas_and_hidden_elements_stay_in_their_line(html, lines):
    assert [b.text for b in html_extract.leaf_blocks(html)] == lines


def test_page_model_learns_the_article(spark):
    pages = [(HTML.replace("Home", f"Menu {i}").replace("Second", f"Text {i} " * (i % 9 + 1)), None) for i in range(40)]
    labelled = [(h, "\n".join(b.text for b in html_extract.leaf_blocks(h)[1:4])) for h, _ in pages]
    model = html_extract.fit(spark.createDataFrame(labelled, "html string, main_text string"))
    table = spark.createDataFrame([(HTML,), (None,), ("",), ("<p>",)], "html string")
    assert [r.text for r in html_extract.with_main_text(table, model).collect()] == ["A & B\nFirst bold line\nSecond part", "", "", ""]


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    blocks = html_extract.leaf_blocks("<p>a.</p><div class=x>bb</div><p>c c c</p><ul><li><a>d</a></ul><h1>e</h1>")
    names = html_extract.features(blocks)
    model = html_extract.PageModel({n: rng.normal(size=2) for row in names for n in row}, rng.normal(size=(2, 2)))

    def score(labels):
        own = sum(model.weights[n][y] for row, y in zip(names, labels) for n in row)
        return own + sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))

    every = [[n >> i & 1 for i in range(len(blocks))] for n in range(2 ** len(blocks))]
    assert model.labels(blocks) == max(every, key=score)


@pytest.fixture
def archive(spark, tmp_path):
    same = "<p>" + "é" * 100
    pages = [(3, "http://a/\r\nWARC-Type: x", same), (1, "u", same), (2, None, same), (4, "v", None), (5, "w", "\r\n\r\nWARC/1.1\r\n"), (6, "z", "short"), (7, "z", "short")]
    path = str(tmp_path / "archive")
    warc.write_warc(warc.plan_records(spark.createDataFrame(pages, "page_id long, url string, html string")), path)
    return path, same, pages


def test_archives_read_back_whole(spark, archive):
    path, same, pages = archive
    rows = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert len(rows) == len(pages)
    assert {i for i, r in rows.items() if r.record_type == "revisit"} == {"<urn:page:2>", "<urn:page:3>"}
    assert rows["<urn:page:3>"].refers_to == "<urn:page:1>" and rows["<urn:page:3>"].payload_length == len(same.encode())
    for page_id, _, html in pages:
        if page_id not in (2, 3):
            assert rows[f"<urn:page:{page_id}>"].payload == (html or "").encode()


def test_header_filters_are_pushed_into_the_reader(spark, archive):
    revisits = warc.read_warc(spark, archive[0], payload=False).where("record_type = 'revisit' AND target_uri IS NOT NULL")
    assert [(r.record_id, r.payload) for r in revisits.collect()] == [("<urn:page:3>", None)]
    assert " Filter (" not in revisits._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(Exception, match="FileNotFoundError"):
        warc.read_warc(spark, archive[0] + "-absent").count()
