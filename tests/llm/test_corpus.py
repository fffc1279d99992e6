"""Corpus operators on small made-up rows, against brute force where a result is exact."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quillmark.llm import graph_search, language_id, line_dedup, main_text, mixing, quality, simhash, toxicity
from quillmark.llm.components import connected_components
from quillmark.llm.exact_search import exact_top
from quillmark.llm.pieces import PieceEncoder, decode_documents, encode_documents, load_vocabulary

DOCS = "doc_id long, text string, source string"


def words(rng: random.Random, n: int, stems: str = "ka lo mi ren tos vu") -> str:
    """Made-up words."""
    return " ".join("".join(rng.choices(stems.split(), k=rng.randint(1, 3))) for _ in range(n))


def brute_simhash(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_of_odd_texts(monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " \n ", "One", "one TWO", "É a b c", "x " * 50, *(words(rng, n) for n in (3, 40, 400))]
    expected = [brute_simhash(t) for t in texts]
    for piece in (1 << 20, 7):  # the second cuts the texts into many pieces
        monkeypatch.setattr(simhash, "_PIECE", piece)
        assert [simhash.simhash(t.encode() if t is not None else None) for t in texts] == expected


def test_near_duplicate_classes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(3)] + prints[:5]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    own = list(range(len(prints)))
    for _ in prints:
        for a, b in itertools.combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                own[a] = own[b] = min(own[a], own[b])
        if all(own[a] == own[b] for a, b in itertools.combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2):
            break
    table = spark.createDataFrame(rows, "doc_id long, print long")
    got = {r["doc_id"]: r["component_id"] for r in table.join(simhash.near_duplicate_classes(table), "print").collect()}
    assert got == dict(enumerate(own))


def test_one_row_stays_of_each_group(spark):
    rng = random.Random(3)
    a, b = words(rng, 80), words(rng, 80)
    docs = spark.createDataFrame([(5, a, "x"), (3, a.upper(), "x"), (3, a, "y"), (None, a, "x"), (7, b, None), (8, None, "x"), (9, "", "x")], DOCS)
    assert sorted(r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()) == [3, 7, 8]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_clashing_columns_stay_as_they_are(spark):
    line = words(random.Random(11), 60)
    docs = spark.createDataFrame([(1, line, "a"), (2, f"{line}\nmore", "b"), (3, None, None)], DOCS)
    for name in ("row", "print", "runs", "own_id", "text_hash", "has_letter", "quality", "copy"):
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    kept = [simhash.keep_one_of_each(docs), line_dedup.drop_repeated_lines(docs), language_id.identify_language(docs, language_id.fit_language_model(docs.withColumn("lang", F.lit("x")))),
            corpus_pipeline.drop_repeats(spark, docs, ""), corpus_pipeline.mix(spark, docs, "")]
    for table in kept:
        for r in table.collect():
            assert all(r[name] == f"own {name}" for name in ("row", "print", "runs", "own_id", "text_hash", "has_letter", "quality", "copy"))


def test_empty_texts_score_as_their_labels_say(spark):
    docs = spark.createDataFrame([(i, None if i % 2 else words(random.Random(i), 40), "a") for i in range(40)], DOCS)
    for good in (0, 1):
        marks = spark.createDataFrame([(i, good if i % 2 else 1 - good) for i in range(30)], "doc_id long, quality int")
        scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality_model(docs, marks)).collect()}
        assert (scores[39] > 0.7) == bool(good)


def test_repeated_passages_go_and_short_lines_stay(spark):
    rng = random.Random(4)
    long_line, run, short = words(rng, 60), "\n".join(words(rng, 12) for _ in range(6)), words(rng, 10)
    rows = [(1, f"{words(rng, 5)}\n{long_line}\n{short}", "a"), (2, f"{short}\n{long_line}\nown words", "b"), (3, f"{run}\n{short}", "a"), (4, f"start\n\n{run}\nend", "a"),
            (5, None, "a"), (6, "", None), (None, long_line, "a"), (7, f"{long_line}\n{long_line}", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("removed_lines", F.lit("clash"))
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{short}\nown words", 1), 3: (rows[2][1], 0), 4: ("start\n\nend", 6), 5: (None, 0), 6: ("", 0), None: ("", 1), 7: ("", 2)}


def test_mix_meets_targets_and_agrees_with_itself(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.randint(1, 9)), rng.choice(["a", "a", "a", "b", None])) for i in range(600)] + [(601, None, "a"), (602, "", "c")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))
    assert len(got) == len(rows) and {r["doc_id"]: r["size"] for r in got}[602] == 0
    total = sum(r["size"] for r in got)
    assert sum({r["source"]: r["target"] for r in got}.values()) == pytest.approx(total)
    for source in ("a", "b", None):
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 9
        assert own[0]["target"] <= 3 * own[0]["source_size"] and max(r["copies"] for r in own) <= 3
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def vectors(spark, count: int = 400, width: int = 8):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.3, (count, width)).astype(np.float32))]
    rows += [(count + i, rows[1][1]) for i in range(40)]  # one vector many times
    odd = [(2000, None), (2001, [None] * width), (2002, [float("nan")] * width), (2003, [0.0] * width), (None, rows[0][1]), rows[3]]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, vector array<float>")


def test_exact_search_matches_brute_force(spark):
    rows, table = vectors(spark)
    ids, matrix = np.array([*(r[0] for r in rows), 2003]), np.floor(np.array([*(r[1] for r in rows), [0.0] * 8]) * 64).astype(int)
    got = exact_top(table, F.col("vec_id") % 20 == 0, top=5).collect()
    for query in ids[ids % 20 == 0]:
        scores = matrix @ matrix[ids == query][0]
        expected = sorted((-s, i) for i, s in zip(ids.tolist(), scores.tolist()) if i != query)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])] == expected
    assert exact_top(table.limit(0), F.lit(True)).count() == 0


def test_graph_search_finds_the_nearest(spark):
    rows, table = vectors(spark)
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    got, hits, asked = graph_search.nearest_by_graph(table, F.col("vec_id") % 20 == 0, top=5, neighbours=16).collect(), 0, ids[ids % 20 == 0]
    for query in asked:
        scores = matrix @ matrix[ids == query][0]
        expected = sorted((-s, i) for i, s in zip(ids.tolist(), scores.tolist()) if i != query)[:5]
        hits += len({i for _, i in expected} & {r["vec_id"] for r in got if r["query_id"] == query})
    assert len(got) == 5 * len(asked) and hits >= 0.9 * 5 * len(asked)


def test_graph_grows_from_few_random_neighbours(spark):
    matrix = np.random.default_rng(9).normal(0, 0.3, (3000, 12))
    codes = graph_search._codes(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "node long, vector array<double>")).persist()
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    cosine = unit @ unit.T - 2 * np.eye(len(unit))
    nearest = np.argsort(-cosine, axis=1)[:, :10]

    def recall(rounds: int) -> float:
        near = {r["node"]: {x["id"] for x in r["near"]} for r in graph_search.build_graph(codes, neighbours=20, rounds=rounds).collect()}
        return float(np.mean([len(near[i] & set(best)) / 10 for i, best in enumerate(nearest.tolist())]))

    assert recall(0) < 0.05 and recall(12) > 0.9


def test_graph_compares_no_pair_twice_at_one_place(spark):
    vectors = np.random.default_rng(5).normal(0, 1, (6, 8))
    codes = graph_search._codes(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<double>"))
    members = codes.withColumns({"floor": F.lit(float("-inf")), "fresh": F.col("node") >= 4})
    met = graph_search._meet(members.groupBy().agg(F.collect_list(F.struct("node", "code", "floor", "fresh")).alias("members")), 6).collect()
    assert {(r["node"], x["id"]) for r in met for x in r["near"]} == {(a, b) for a in range(6) for b in range(6) if a != b and max(a, b) >= 4}


def test_pieces_equal_the_library_and_decode(spark):
    import os

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng, encoder = random.Random(7), PieceEncoder(load_vocabulary())
    texts = ["".join(rng.choices(" abcdethni\n  é日🙂.,'09\tthe", k=rng.randint(1, 60))) for _ in range(2000)] + ["ab" * 3000 + " " * 70, ""]
    assert [encoder.encode(t).tolist() for t in texts] == model.encode(texts)
    docs = spark.createDataFrame([*((i, t, "a") for i, t in enumerate(texts[:50])), (None, None, None)], DOCS).withColumn("ids", F.lit(0))
    back = decode_documents(encode_documents(docs, load_vocabulary()), load_vocabulary())
    assert back.where(~F.col("decoded").eqNullSafe(F.col("text"))).count() == 0


def test_main_text_without_marked_article():
    page = """<title>T</title><body class="with-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
        <ul class="main-menu"><li>One<li>Two</ul><div id="content"><h2>Title</h2><p>First &amp; <i>fore</i>most\n words.</p><div class="ad-slot">Buy</div>
        <ul><li>item</ul><p>Last.</div><section id="comments"><article class="comment"><p>A reader who writes more words than the article has.</article></section><footer>(c)</footer>"""
    assert main_text.main_text(page, main_text.RegionWeights()) == "Title First & foremost words. item Last."
    assert main_text.main_text(None, main_text.RegionWeights()) == ""


def test_names_alone_do_not_cut_articles():
    weights = main_text.RegionWeights()
    for page, text in {
        "<body><nav><a>Home</a></nav><article class='post promo'><p>Some words of it.</p></article>": "Some words of it.",
        "<main><section class='alert-fatigue'><p>Too many alarms.</p></section></main>": "Too many alarms.",
        "<article><p>First.</p><section class='discussion'><p>Second.</p></section><div class='ad'>Buy</div><p>Third.</p></article>": "First. Second. Third.",
        "<article>a < b and <b>c</b> > d <img alt='>'> e</article>": "a < b and c > d e",
        "plain words < and > signs": "plain words < and > signs",
    }.items():
        assert main_text.main_text(page, weights) == text


def test_learned_names_decide(spark):
    body = "".join(f"<p>{words(random.Random(i), 30)}</p>" for i in range(5))
    pages = [(i, f"<div class='zorb'>{words(random.Random(i), 40)}</div><article class='menu'>{body}</article>") for i in range(20)]
    weights = main_text.fit_region_weights(spark.createDataFrame([*pages, (None, None)], "page_id long, html string"))
    assert weights.names["zorb"] < main_text.NOISE < 0 < weights.names["menu"]


def test_broken_pages_take_linear_time():
    import time

    start = time.monotonic()
    for part in ("<a ", "<a href='", '<p class="x> ', "<b>", "<div></p>", "<b><h1>", "<!-- ", "<script>", "<", "<a '\">"):
        for tail in ("", ">", " <p>end</p>"):
            main_text.main_text(part * (300_000 // len(part)) + tail, main_text.RegionWeights())
    assert time.monotonic() - start < 60  # under a second each; an hour if time grew with the square


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(300):
        bad, lang = i % 3 == 0, i % 2
        text = words(rng, rng.randint(20, 200), "ka lo mi ren" if lang else "sch ung pfe tz")
        rows.append((i, " ".join(w + ("!!! zorg" if bad and rng.random() < 0.2 else "") for w in text.split()), "de" if lang else "xx"))
        labels.append((i, int(not bad), int(bad)))
    odd = [(900, None, None), (901, "", "de"), (902, "123 ...", None), (None, "ka lo", "de")]
    docs, marks = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"), spark.createDataFrame(labels + [(900, None, None)], "doc_id long, quality int, toxic int")
    train = F.col("doc_id") % 5 != 0
    model = language_id.fit_language_model(docs.where(train))
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(docs, model).collect()}
    assert [found[i] for i in (900, 901, 902)] == ["und"] * 3 and all(found[i] == rows[i][2] for i in range(0, 300, 5))
    good = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality_model(docs, marks.where(train))).collect()}
    toxic = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, marks.where(train))).collect()}
    assert np.mean([(good[i] >= 0.5) == (i % 3 != 0) for i in range(0, 300, 5)]) > 0.9
    assert np.mean([(toxic[i] >= 0.5) == (i % 3 == 0) for i in range(0, 300, 5)]) > 0.9
    assert all(0 <= s <= 1 for s in [*good.values(), *toxic.values()]) and len(good) == len(toxic) == 304
    nothing = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, marks.limit(0)))
    assert {r["score"] for r in nothing.collect()} == {0.5}


def test_no_document_is_dropped_without_labels(spark, tmp_path):
    docs = spark.createDataFrame([(i, words(random.Random(i), 50), "a") for i in range(6)], DOCS)
    for name, rows in {"empty": [], "null": [(1, None), (None, 1)], "elsewhere": [(i, 1) for i in range(100, 120)]}.items():
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(str(tmp_path / name / "labels.parquet"))
        assert corpus_pipeline.drop_poor_documents(spark, docs, str(tmp_path / name)).count() == 6


def test_codewords_stay_apart():
    for classes in (2, 4, 5, 12):
        code = language_id.codewords(classes).astype(int)
        assert min((a != b).sum() for a, b in itertools.combinations(code, 2)) >= (1 if classes == 2 else 2)
