"""Manifest, collocations and personal data of small corpora, each against a plain version."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from impactlens.llm import html_text, merkle, personal_data, phrases, topk, warc

FIELDS = "doc_id long, lang string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and witnesses, level by level."""
    witnesses, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run, k = nodes[p // 8 * 8 : p // 8 * 8 + 8], p % 8
            witnesses[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            at[i] = p // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], witnesses


def test_manifest_equals_a_plain_tree(spark):
    # Over one block of leaves, a lone leaf, no language, repeated rows, and a column named like a result.
    rows = [(i, "a", f"t{i}") for i in range(4200)] + [(1, "b", None)] + [(7, None, "x"), (7, None, "x"), (None, None, "")]
    docs = spark.createDataFrame(rows, FIELDS).withColumn("root", F.lit(1)).repartition(5)
    found = merkle.manifest(docs.withColumn("leaf", merkle.leaf_digest(["doc_id", "lang", "text"])))
    checked = found.withColumn("folded", merkle.folded("leaf")).withColumn("changed", merkle.folded(F.sha2("leaf", 256))).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0] is not None, r[0] or 0, sha("".join(map(field, r)))))
    order = [None, "a", "b"]
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    want = Counter((leaf, trees[g][0], root, tuple(w + top)) for g, top in zip(order, tops) for (*_, leaf), w in zip(sorted(groups[g]), trees[g][1]))
    assert Counter((r["leaf"], r["subroot"], r["root"], tuple(zip(r["before"], r["after"]))) for r in checked) == want
    assert all(r["folded"] == root != r["changed"] for r in checked)


def test_collocations_equal_direct_counts(spark):
    # Made-up phrases: repeated words, ends of pieces, several spaces, no language, null and empty texts.
    texts = ["red wine and cheese. Red  wine\tand bread", "go go go go go", "salt, pepper; salt pepper\nsalt", "", None, "É é wine and É é", "x" * 5000 + " red wine"]
    rows = [(i, "a" if i % 3 else None, texts[i % 7]) for i in range(140)]
    found = phrases.collocations(spark.createDataFrame(rows, FIELDS).repartition(3), least=10, top=9).collect()
    counts, words = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    want = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= 10}
        inside = {p[i : i + 2] for p, a in frequent.items() if len(p) == 3 for i in (0, 1) if 100 * a >= 50 * n[p[i : i + 2]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1_000_000 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        want += [(lang, i, p.decode(), -a, l, r, words[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:9], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


#: The patterns of certain spans, as they are usually written.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda digits, m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda digits, m: all(int(x) < 256 for x in m.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda digits, m: 16 <= len(digits) <= 19 and sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda digits, m: 8 <= len(digits) <= 15),
}


def test_personal_data_keeps_certain_spans_and_adds_hidden_ones(spark):
    # All made up for the test, the numbers too.
    texts = [
        "a@b.com_x@y.org b@c..d é😀 q@w.e", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.04", "+1 (269) 555-3296 4524132264652876 and", "4451718024887799 27.65.93.188 x",
        "mail joe (at) example (dot) com", "9" * 50_000, "a." * 30_000, "+1 " + "(" * 30_000, "1 " * 20_000, "token = 2353820953013749 here", "", None,
    ] + ["pay 4111111111111111 now, call +1 (212) 555-0100"] * 40
    found = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], FIELDS)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, (p, passes) in PLAIN.items() for m in re.finditer(p, text or "") if passes(re.sub("[^0-9]", "", m[0]), m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in found[i] if s["certain"]] == want
    added = {i: {texts[i][s["start"] : s["end"]] for s in spans if not s["certain"]} for i, spans in found.items()}
    assert added[2] == {"+1 (269) 555-3296", "4524132264652876"} and added[3] == {"4451718024887799"} and not added[9]


@pytest.mark.parametrize("page, text", [
    ("<p>a<!-- x <b>no</b> y", "a"),
    ("<script><!-- a</script><p>yes", "yes"),
    ("<pre>\n a\n b</pre>", " a\n b"),
    ("<table><tr><td rowspan=2>r<td>b<td>c<tr><td>d<td>e</table>", "r  b  c\n   d  e"),
    ("<table><tr><td colspan=2>wide<td>z<tr><td>a<td>b<td>c</table>", "wide  z\na  b  c"),
    (f"<table><tr><td>{'x' * 70}<td>c<tr><td>d<td>e</table>", f"{'x' * 70}  c\nd{' ' * 71}e"),
])
def test_broken_and_spanning_markup(page, text):
    assert html_text.visible_text(page) == text


def test_large_ids_and_components_stay_exact(spark, tmp_path):
    large = 2**53 + 1
    pages = spark.createDataFrame([(i, f"http://a/{i}", "y" * 200) for i in (large, large + 2)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"), F.timestamp_seconds(F.lit(1)))
    found = {r["page_id"]: r for r in warc.capture_index(warc.read_captures(spark, str(tmp_path / "archives"))).collect()}
    assert found[large + 2]["refers_to"] == large and found[large]["refers_to"] is None
    assert {r["payload_digest"] for r in found.values()} == {sha("y" * 200)}
    vectors = spark.createDataFrame([(0, [1.0, 0.5]), (1, [2.0**20, 0.0]), (2, [0.5, 0.5]), (3, [2.0**40, 2.0**40])], "vec_id long, embedding array<double>")
    best = topk.top_k(vectors, vectors.filter("vec_id = 0"), k=2).collect()
    assert [(r["vec_id"], r["score"]) for r in best] == [(3, 2**56 + 2**55), (1, 2**36)]
