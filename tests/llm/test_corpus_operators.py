"""The corpus operators against brute force on small invented rows, odd ones included."""

import hashlib
import itertools
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, jaccard, mixing, neighbours, packing, repeats, sharding, token_counts, toxicity, url_filter
from quarry.llm.tokens import WholeTextTokenizer, tokenizer_path

SCHEMA = "doc_id bigint, source string, text string, _text string"  # _text: a column whose name an operator also uses


def invented_texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 60, 200]))) for _ in range(40)]
    for base in texts[:8]:  # near copies with a few words changed
        for _ in range(5):
            near = base.split()
            for _ in range(len(near) // 60):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near).capitalize())
    passage = " ".join(rng.choices(words, k=40))
    texts += [t + "\n" + passage for t in texts[10:20]] + texts[:12] + [None, "", None, " \t ", "a  b", "long " * 5000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, [None, "b", "a", "a"][i % 4], t, "x") for i, t in enumerate(invented_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("doc_id < 0")


def test_exact_duplicates(docs, texts, nothing):
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.find_duplicates(docs).collect()}
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t, []).append(i)
    assert got == {i: (max(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    assert exact_dedup.drop_duplicates(docs).count() == len(groups)
    assert exact_dedup.find_duplicates(nothing).count() == 0


@pytest.mark.parametrize("n", [1, 2, 1000])
def test_golomb_round_trip(n):
    values = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64))
    assert (exact_dedup.golomb_decode(len(values), *exact_dedup.golomb_encode(values)) == values).all()


def test_similar_groups(docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard.similar_groups(nothing).count() == 0


def test_repeated_passages(docs, texts, nothing):
    first, want = {}, {}
    for i in sorted(texts):
        text = texts[i].encode()
        windows = [text[x: x + 50] for x in range(len(text) - 49)]
        gone = bytearray(len(text))
        for x, w in enumerate(windows):
            if first.get(w, i) < i:
                gone[x: x + 50] = b"\1" * 50
        for w in windows:
            first.setdefault(w, i)
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        want[i] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert repeats.remove_repeats(nothing).count() == 0


def test_mix_meets_targets(docs, texts, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    for source in (None, "a", "b"):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.01 * own[0]["target"] + 5
        assert sum(r["size"] for r in own) == own[0]["source_size"]
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    again = mixing.mix_sources(docs.repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert mixing.mix_sources(nothing).count() == 0


def test_mix_keeps_small_sources(spark):
    # one large source and 300 of one or two documents each
    rows = spark.range(2300).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 1800, "large").otherwise(F.concat(F.lit("s"), F.col("id") % 300)).alias("source"),
        F.when(F.col("id") < 1800, F.repeat(F.lit("w "), F.lit(2000))).otherwise("a few words only").alias("text"))
    mix = mixing.mix_sources(rows, spark.createDataFrame([("large", 1e5)], "source string, weight double")).toPandas()
    of = mix.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), copies=("copies", "sum"))
    assert len(of) == 301 and ((of["taken"] - of["target"]).abs() <= 1).all() and (of["copies"] > 0).all()
    assert set(mixing.mixed_documents(rows).select("source").distinct().toPandas()["source"]) == set(of.index)
    spread = np.histogram(mix[(mix["source"] != "large") & (mix["taken"] > 0)]["place"], 10, (0, 1))[0]
    assert spread.min() > 0.5 * spread.mean()


def test_shards_are_even(spark, nothing):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 7 + 1).alias("n"), F.when(F.col("id") % 3 > 0, F.lit(5.0)).alias("hot"))
    got = sharding.shard_documents(rows, {"hot": F.col("hot"), "n": F.col("n")}, F.col("n"), shards=6).toPandas()
    assert sorted(got["doc_id"]) == list(range(3000))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 30
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert sharding.shard_documents(nothing, {"n": F.col("doc_id")}, F.lit(1), shards=3).count() == 0


def test_packing(docs, texts, nothing):
    pieces = packing.pack_pieces(packing.token_pieces(docs, tokenizer_path(), 512), 512).toPandas()
    encode = WholeTextTokenizer.of(tokenizer_path()).encode
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        assert b"".join(own["ids"]) == encode(texts[doc_id]).tobytes() + bytes(4)
        assert (own["length"].iloc[1:] == 512).all()
    assert set(pieces["doc_id"]) == set(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 512
    assert packing.pack_pieces(packing.token_pieces(nothing, tokenizer_path())).count() == 0


def test_tokenizer_matches_its_library():
    from tokenizers import Tokenizer

    plain, rng = Tokenizer.from_file(tokenizer_path()), random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices([" ", "  ", "\n", "don't", "12", ".", "é", "中", "<|endoftext|>", "\x1c", "the"], k=8))
        assert WholeTextTokenizer.of(tokenizer_path()).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_section_tokens_add_up(docs, texts):
    halves = F.array(F.expr("left(text, 7)"), F.lit(None).cast("string"), F.expr("substr(text, 8)"))
    encode = WholeTextTokenizer.of(tokenizer_path()).encode
    for rule in token_counts.RULES:
        got = token_counts.section_token_counts(docs, halves, tokenizer_path(), rule).toPandas().groupby("doc_id")["n_tokens"].sum()
        assert got.to_dict() == {i: len(encode(t)) for i, t in texts.items()}
    ends = np.array([3, 10, 12]), np.array([4, 12])
    assert [token_counts.attribute_tokens(*ends, r)[0].tolist() for r in ("first", "last", "most")] == [[2, 1], [1, 2], [1, 2]]


def test_every_document_has_a_line(spark, tmp_path):
    spark.createDataFrame([(1, None), (2, ""), (3, "a\nb")], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = token_counts.run_line_token_counts(spark, str(tmp_path)).toPandas()
    assert got.groupby("doc_id").size().to_dict() == {1: 1, 2: 1, 3: 2}


def test_toxicity_on_held_out_texts(spark, docs):
    rng = random.Random(8)
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "si", "to"]
    text = lambda toxic: " ".join(["".join(rng.choices(syllables, k=3)) for _ in range(40)] + ["zwackig"] * toxic)  # an invented insult
    texts, labels = zip(*[(text(i % 3 == 0), i % 3 == 0) for i in range(300)], strict=True)
    model = toxicity.fit_ngram_model(list(texts[:200]), np.array(labels[:200]))
    assert [model.score(t) >= 0.5 for t in texts[200:]] == list(labels[200:])
    no_labels = spark.createDataFrame([(1, None)], "doc_id bigint, toxic int")
    assert toxicity.toxicity_score(toxicity.train_toxicity(docs, no_labels), F.col("text")) is not None
    assert 0 <= model.score("") <= 1


def test_url_verdicts(spark):
    urls = [None, "no scheme", "http://", "HTTP://A.Example.NET/en/1?q=1#x", "http://example.net/en", "https://x.org/fr/2", "http://knet/", "http://a.com"]
    got = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), url_filter.PAGE_RULES).collect()}
    assert [got[i]["rule"] for i in range(8)] == [None, None, None, "example.net/en/", "net/", "org/fr/", None, None]
    assert (got[3]["host"], got[3]["path"], got[3]["verdict"]) == ("a.example.net", "/en/1", "allow")
    assert got[4]["verdict"] == "block" and got[0]["host"] == "" and {r["verdict"] for r in got.values()} <= {"allow", "block"}


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:600] = vectors[100]  # one frequent vector
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16)]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id bigint, embedding array<float>")
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") % 50 == 0, candidates=600).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        scores = (unit @ unit[q]).round(12)
        scores[q] = -9
        own = got[got["query_id"] == q].sort_values("rank")
        assert len(own) == 5 and own["score"].is_monotonic_decreasing
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:5]) & set(own["vec_id"]))
    assert hits >= 0.9 * 5 * 60 and got["query_id"].nunique() == 60


@pytest.mark.parametrize("pivots", [1, 16, 256, 400])
def test_footrule_holds_opposite_orders(pivots):
    up = np.arange(pivots, dtype=np.int16)
    ranks = np.stack([up, up[::-1], np.roll(up, 1)])
    expected = [sum(abs(int(a) - int(b)) for a, b in zip(row, up)) for row in ranks]
    copy = ranks.copy()
    got = neighbours.footrule(copy, up)
    assert got.tolist() == expected and got[1] == pivots ** 2 // 2 and got.dtype == np.int64
    assert copy.tolist() == np.abs(ranks - up).tolist()  # no further arrays of this size


def test_a_block_search_builds_one_table(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8))
    vectors[50:90] = vectors[50]  # equal vectors
    ids, pivots = rng.permutation(300), neighbours._unit(vectors[100:116])
    built = []
    monkeypatch.setattr(neighbours.pd, "DataFrame", lambda data, f=pd.DataFrame: built.append(1) or f(data))
    got = neighbours.search_block(ids, vectors, ids[40:60], vectors[40:60], pivots, 5, 4, 300)
    assert len(built) == 1 and dict(got.dtypes.astype(str)) == {"query_id": "int64", "vec_id": "int64", "score": "float64"}
    unit = neighbours._unit(vectors)
    for q in range(40, 60):
        order = [i for i in np.lexsort((ids, -(unit @ unit[q]).round(12))) if i != q][:5]
        assert got[got["query_id"] == ids[q]]["vec_id"].tolist() == ids[order].tolist()
    alone = neighbours.search_block(ids[:1], vectors[:1], ids[:1], vectors[:1], pivots, 5, 4, 300)
    assert alone.empty and list(alone) == ["query_id", "vec_id", "score"]


def test_digest_of_kept_bytes(docs):
    row = repeats.remove_repeats(docs.filter("doc_id = 0")).select(F.sha2("kept", 256), "kept").first()
    assert row[0] == hashlib.sha256(row[1]).hexdigest()


def test_long_runs_of_blanks_are_encoded():
    from tokenizers import Tokenizer

    text = "a" + " " * 1_200_000 + "b" + "\n" * 1_200_000
    assert WholeTextTokenizer.of(tokenizer_path()).encode(text).tolist() == Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids


def test_one_long_text_does_not_empty_the_training_set(spark):
    rows = [(i, "you awful fool" if i % 2 else "a pleasant day") for i in range(60)] + [(i, "word " * 60_000) for i in range(60, 70)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.train_toxicity(docs, labels, max_bytes=300_000)
    assert model.score("you awful fool") > 0.5 > model.score("a pleasant day")


def test_vectors_of_another_length_are_left_out(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)] + [(60, rng.normal(size=9).tolist())]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=5).collect()
    assert sorted((r.query_id, r["rank"]) for r in got) == [(q, k) for q in (0, 20, 40) for k in range(1, 6)]
    assert all(r.vec_id != 60 for r in got)
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_mixing_keeps_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "s", "one two three", i) for i in range(20)], "doc_id bigint, source string, text string, _copy bigint")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {(r.doc_id, r._copy) for r in mixed.collect()} <= {(i, i) for i in range(20)}


def test_similar_groups_passes_few_texts_at_a_time(docs, spark, monkeypatch):
    name, seen, settle = "spark.sql.execution.arrow.maxRecordsPerBatch", [], jaccard.settle
    before = spark.conf.get(name)
    monkeypatch.setattr(jaccard, "settle", lambda df: (seen.append(int(spark.conf.get(name))), settle(df))[1])
    jaccard.similar_groups(docs.limit(5))
    assert seen and max(seen) <= 1000
    assert spark.conf.get(name) == before


def test_stretches_go_to_all_owners_alike():
    text = "".join(random.Random(8).choices("abcdefgh ", k=200_000)).encode()  # made up for the test
    shares = np.bincount(jaccard.owner_of(repeats.stretches(text)[2][:, 0], 20), minlength=20)
    assert shares.max() < 1.5 * shares.mean()


def test_repeated_passages_move_texts_once(docs, spark, tmp_path):
    """The texts cross the network once in the last step, though it reads them twice."""
    docs.write.parquet(str(tmp_path / "docs"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = repeats.remove_repeats(spark.read.parquet(str(tmp_path / "docs")))
        cut.collect()
        plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count(" AS n_bytes#") == 1 and "ReusedExchange" in plan  # one projection of the texts, read again


def test_owners_answer_by_message():
    """One row for each message, not for each document at each owner: those would grow with their product."""
    doc_ids, counts = np.arange(3), np.full(3, 2, np.int32)
    hashes = np.array([1, 2, 2, 3, 1, 9], np.uint64)
    messages = pd.DataFrame({"sender": [5], "owner": [0], "doc_ids": [doc_ids.tobytes()], "counts": [counts.tobytes()], "shingles": [hashes.tobytes()]})
    answers = repeats._earlier(messages)
    assert len(answers) == 1
    rows = repeats._by_document(np.unpackbits)(answers)
    assert dict(zip(rows["doc_id"], rows["said"], strict=True)) == {1: b"\1\0", 2: b"\1\0"}


def test_mix_holds_targets_in_every_stretch(spark):
    """Slots follow the targets all along the mix, and small sources have some too."""
    sources = spark.createDataFrame([("0a", 5000.0), ("0b", 3000.0), ("0c", 2000.0), ("0d", 1.0)], "_key string, target double")
    slots = mixing.scheduled_slots(sources, 4, 4096).toPandas()
    assert sorted(slots["slot"]) == list(range(4096))
    for _, stretch in slots.groupby(slots["slot"] // 256):
        shares = stretch["_key"].value_counts(normalize=True)
        assert abs(shares["0a"] - 0.49) < 0.03 and abs(shares["0b"] - 0.295) < 0.03 and shares["0d"] > 0
    for _, own in slots.sort_values("slot").groupby("_key"):
        assert list(own["_rank"]) == list(range(len(own)))
