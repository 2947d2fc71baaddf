"""Text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import (
    arrow_tokens, bytepair, components, compression, decontamination, html_text, jaccard, language, outliers, passages,
    repetitions, secrets,
)
from reelhouse.llm import queries as jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")


def near_copies(seed=1, bases=12, copies=9):
    """Made-up texts: families of one text with a few words exchanged, short and long ones."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    out = []
    for b in range(bases):
        base = rnd.choices(vocabulary, k=rnd.choice([8, 12, 21, 22, 60, 300]))
        for c in range(copies):
            words = list(base)
            for _ in range(rnd.randint(0, 1 + len(base) // 60)):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            out.append(" ".join(words[: len(words) - c % 2]))
    return out


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(spark, size, percent):
    texts = near_copies() + ["", None, "A b", "a B", "x"]
    groups = jaccard.linked_groups(docs_of(spark, texts), size=size, percent=percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()}
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_pipeline_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join([*words[:50], "other", *words[51:94]]), " ".join(words[:60])]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs_of(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_different_texts_of_one_id_are_compared_each(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(80)) for c in "ab")
    rows = [(1, first), (1, second), (2, first + " more"), (3, second + " more"), (4, "nothing like the others")]
    got = jaccard.linked_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = components.components(links).collect()
    assert len(roots) == 301 and len({r.root for r in roots}) == 1


def test_repeated_passages_match_brute_force(spark):
    rnd = random.Random(5)
    shared = [[f"p{k}.{i}" for i in range(n)] for k, n in enumerate((49, 50, 51, 90, 400))]
    texts = []
    for i in range(40):
        own = [f"d{i}.{j}" for j in range(rnd.randint(0, 80))]
        texts.append(" ".join(own[:30] + rnd.choice(shared)[rnd.randint(0, 5):] + own[30:] + rnd.choice(shared)))
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in passages.remove_repeats(docs_of(spark, texts)).collect()}
    first = {}
    words = [WORD.findall(t) for t in texts]
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        assert got[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone).encode())


def test_statistics_match_plain_counts(spark):
    texts = ["a b c d e f g h " * 3, "same line\nsame line\n\n \nother <b>\nsame line", "é ü\x0b##", "", None]
    rows = {r.doc_id: r for r in outliers.quality_rules(docs_of(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(rows[i][k] for k in outliers.STATS) == expected


def test_outliers_are_rejected_among_peers(spark):
    rnd = random.Random(2)
    good = [" ".join("x" * rnd.randint(3, 7) + str(rnd.random())[2:4] for _ in range(rnd.randint(60, 200))) for _ in range(300)]
    odd = [" ".join("#" * 30 + str(i) + str(k) for k in range(80)) for i in range(5)]  # made-up symbol junk
    got = {r.doc_id: r.kept for r in outliers.quality_rules(docs_of(spark, good + odd)).collect()}
    assert all(got[i] for i in range(300)) and not any(got[300 + i] for i in range(5))


def test_outliers_that_lie_together_do_not_capture_the_estimate(spark):
    rnd = np.random.default_rng(3)
    usual = rnd.normal(0, 1, (700, 5)) * [1, 1, 0.1, 0.1, 0.1] + [6, 5, 0, 0, 0]
    # Made-up junk: nearly a quarter of all rows, all alike.
    junk = rnd.normal(0, 0.05, (210, 5)) + [9, 12, 0.9, 0.9, 0.9]
    rows = spark.createDataFrame([("g", i, *map(float, x)) for i, x in enumerate(np.concatenate([usual, junk]))],
                                 "peers string, draw long, " + ", ".join(f"{f} double" for f in outliers.FEATURES))

    def estimate(starts, few=True):
        return outliers.robust_estimates(rows, 0.75, 2, starts, few).first()

    one, several = estimate(1), estimate(8)
    assert several.log_det < one.log_det - 1
    assert abs(several.centre[1] - 5) < 0.3 < abs(one.centre[1] - 5)
    assert np.allclose(estimate(8, few=False).centre, several.centre)


def test_small_sources_are_judged_by_their_whole_language(spark):
    sizes = [("en", "big", 300), ("en", "small", 3), ("xx", "rare", 2)]
    rows = spark.createDataFrame([(lang, source) for lang, source, n in sizes for _ in range(n)], "lang string, source string")
    groups = outliers._peer_groups(rows.withColumn("own", F.col("source")), 200).collect()
    wide = '{"lang":"en"}'
    assert {r.own: (r.peers, r.learn) for r in groups} == {
        "big": ("big", ["big", wide, "all"]), "small": (wide, [wide, "all"]), "rare": ("all", ["all"])}


def test_benchmark_passages_survive_exchanged_words(spark):
    item = [f"thé{i}" for i in range(40)]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = ["start " + " ".join(item) + " end", " ".join(changed).upper(), " ".join(item[:9]), "nothing of it"]
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.end, r.n_equal)
           for r in decontamination.contaminated(docs_of(spark, texts), tests).collect()}
    assert got[0, 7] == (1, 41, 40) and set(got) == {(0, 7), (1, 7)}


def test_separate_parts_of_a_benchmark_item_are_found(spark):
    item = [f"w{i}" for i in range(80)]
    texts = [" ".join([*item[:20], *(f"own{i}" for i in range(40)), *item[60:]]), " ".join(item[:8] + ["x"] * 64 + item[72:])]
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = [tuple(r) for r in decontamination.contaminated(docs_of(spark, texts), tests).collect()]
    assert got == [(0, 7, 20, 60, 80)]


def test_short_benchmark_items_are_found_whole(spark):
    texts = ["so Who wrote the Iliad? nobody", "who wrote the other Iliad", "one two three four five six seven eight nine ten", "wrote"]
    items = [(1, "Who wrote the Iliad?"), (2, texts[2]), (3, texts[2] + " eleven"), (4, "")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.contaminated(docs_of(spark, texts), tests).collect())
    assert got == [(0, 1, 4, 1, 5), (2, 2, 10, 0, 10)]


def test_longest_stretch_matches_all_stretches():
    rnd = random.Random(4)
    for _ in range(300):
        places = np.array(sorted(rnd.sample(range(60), rnd.randint(1, 40))))
        share = rnd.choice([0.5, 0.6, 0.9, 1.0])
        a, b = decontamination.longest_stretch(places, share)
        dense = [(j - i + 1, i, j) for i in range(len(places)) for j in range(i, len(places))
                 if j - i + 1 >= share * (places[j] - places[i] + 1) - 1e-9]
        assert (b - a + 1, a, b) == max(dense)


def test_secrets_are_found_and_told_apart_by_owner(spark):
    # Credentials made up for the test.
    example, own = "AKIA" + "Q7" * 8, "password: 'hunter2hunter2'"
    texts = [f"é {example} x"] * 5 + [f"say {own}, {'0af' * 9}", "token=abc secret=token: abcdefgh", None]
    docs = docs_of(spark, texts)
    found = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.found] for r in secrets.find_secrets(docs).collect()}
    assert found[0] == [("access", 2, 22, False)]
    assert found[5] == [("assign", 4, 29, True), ("hex", 32, 59, True)]
    assert 6 not in found and 7 not in found
    joined = secrets.attach_secrets(docs, secrets.find_secrets(docs))
    clean = {r.doc_id: r.t for r in joined.select("doc_id", secrets.masked(F.col("text"), F.col("found")).alias("t")).collect()}
    assert clean[0] == texts[0] and clean[5] == "say [secret]', [secret]" and clean[7] is None


def test_quality_and_language_are_learned(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.text_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    guessed = jobs.document_languages(spark, folder).where("held_out").join(known, "doc_id")
    assert guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_every_part_of_a_long_text_counts_for_its_quality():
    rnd = random.Random(3)
    # Made-up texts: sentences of one vocabulary are good, those of the other bad.
    good, bad = ([" ".join(rnd.choices([f"{c}{i * 7919}" for i in range(900)], k=40)) for _ in range(400)] for c in ("g", "b"))
    of = compression.features(*("\n".join(part[:200]).encode() for part in (good, bad)))
    short, long = of(["\n".join(bad[200:210]), "\n".join(bad[200:])])
    assert short[1] < 0 and long[1] < 0.8 * short[1]
    assert b"".join(compression._pieces(b"abc" * 5000)) == b"abc" * 5000


def _model(spark, **texts):
    rows = spark.createDataFrame(list(texts.items()), "lang string, text string")
    return language.kneser_ney(language.trigram_counts(rows))


def test_kneser_ney_probabilities_sum_to_one(spark):
    model = _model(spark, en="the cat and the hat", de="ein Hut für die Katze")
    letters = np.array(sorted({ord(c) for c in "the cat and the hat ein hut für die katze"}), np.int64)
    for i, context in enumerate(("th", "hu")):
        before = (ord(context[0]) << language.BITS | ord(context[1])) << language.BITS
        p = np.exp(language.log_probability(model, i, before | letters))
        unseen = np.exp(language.log_probability(model, i, np.array([before | 0x10FFFF])))
        assert abs(p.sum() + unseen[0] - 1) < 1e-5 and 0 < unseen[0] <= p.min() * 1.001


def test_kneser_ney_matches_plain_computation(spark):
    text = " the cat and the hat that ate the other cat "
    model = _model(spark, en=text)
    n3 = Counter(text[i:i + 3] for i in range(len(text) - 2))
    n2 = Counter(g[1:] for g in n3)
    n1 = Counter(g[1:] for g in n2)

    def discount(n):
        once, twice = (sum(v == k for v in n.values()) for k in (1, 2))
        return once / (once + 2 * twice) if once and twice else 0.5

    def p(gram):
        if len(gram) == 1:
            return 0.99 * n1[gram] / sum(n1.values()) + 0.01 / (len(n1) + 1)
        n = n3 if len(gram) == 3 else n2
        after = [v for g, v in n.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        d = discount(n)
        return max(n[gram] - d, 0) / sum(after) + d * len(after) / sum(after) * p(gram[1:])

    grams = [*n3, "thz", "zth", "xyz", "hec", "ttt"]
    keys = np.array([ord(a) << 2 * language.BITS | ord(b) << language.BITS | ord(c) for a, b, c in grams])
    assert np.allclose(np.exp(language.log_probability(model, 0, keys)), [p(g) for g in grams], rtol=1e-4)


def test_every_kind_of_trigram_is_kept(spark):
    # Made-up text with a large alphabet: more than 100,000 different trigrams, nearly all of them once.
    rnd = random.Random(5)
    text = "".join(chr(rnd.randint(0x4E00, 0x9FFF)) for _ in range(120_000))
    model = _model(spark, zh=text, en="some text")
    keys = np.unique(language.trigrams([text])[0])
    assert len(keys) > 119_000 and not np.isnan(language._look_up(model.files[1], keys)).any()


def test_without_training_texts_no_language_is_known(spark, no_docs):
    model = language.fit_language_model(no_docs)
    assert language.predict_language(no_docs, model).collect() == []
    got = language.predict_language(docs_of(spark, ["some text", None]), model).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in got] == [("und", 0.0, True)] * 2


def test_main_text_of_pages():
    page = """<head><title>T</title><script>var a="</p>";</script></head><div class="ad">Buy bread now!</div><article>
    <h1>A &amp; B</h1><p>One  line.<p>Two &lt;b&gt;<br>three</article><footer>&copy; Somebody who owns this page</footer>"""
    texts, rows = html_text.blocks(page)
    keep = html_text.main_text_tree().predict(html_text.with_neighbours(rows))
    assert [t for t, k in zip(texts, keep, strict=True) if k] == ["A & B", "One line.", "Two <b> three"]


def test_byte_pairs_match_the_rank_file():
    import tiktoken

    ranks = bytepair.rank_file()
    codec = bytepair.codec(ranks)
    plain = tiktoken.Encoding("plain", pat_str=bytepair.PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(bytepair.byte_strings(ranks))})
    for text in ["", "  two  spaces \n\n x\t\ty ", "we'll've 's", "日本語　全角 \x85 \x1c a", "<|endoftext|>", "🤷🏽‍♀️ \x00 ▁a", "x" * 3000]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_token_files_give_back_every_document(spark):
    texts = ["", None, "short", "a long text " * 5000, "last"]
    files = arrow_tokens.write_sequences(docs_of(spark, texts), arrow_tokens.tokenizer_file())
    got = sorted(arrow_tokens.read_sequences(files).collect())
    assert [r.doc_id for r in got] == list(range(5)) and got[0].n_tokens == got[1].n_tokens == 1
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(5)]


def test_token_files_hold_the_ids_of_the_tokenizers_library(spark, data_root):
    import zlib

    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(arrow_tokens.tokenizer_file())
    plain.encode_special_tokens = True
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = [(10**6 + i, t) for i, t in enumerate(["<|endoftext|> a\x1cb \x85 c\n\n d", "\x1c \x1d", "日本語　全角   x\r\n", " ", None])]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    got = {r.doc_id: r.ids_crc32 for r in arrow_tokens.read_sequences(arrow_tokens.write_sequences(docs, arrow_tokens.tokenizer_file())).collect()}
    assert got == {r.doc_id: zlib.crc32(np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")) for r in docs.collect()}


def test_a_word_is_encoded_once_whatever_sign_follows(monkeypatch):
    encoder = arrow_tokens._Encoder(arrow_tokens.tokenizer_file())
    given, ids_of = [], encoder._ids_of
    monkeypatch.setattr(encoder, "_ids_of", lambda texts: given.extend(texts) or ids_of(texts))
    assert len(list(encoder(pa.array([f"The word{sign} the word" for sign in (".", ",", "!", "?", ";", "'s")] * 50)))) == 300
    assert sorted("\n".join(given).split("\n")) == sorted(["The", " word", " the", ".", ",", "!", "?", ";", "'s"])


def test_texts_encoded_by_chunks_get_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(arrow_tokens.tokenizer_file())
    plain.encode_special_tokens = True
    rnd = random.Random(3)
    # Made-up texts of characters that change how a vocabulary splits its neighbours.
    pool = [*"aB s't 1,!\n\t\r\v\x1c\x00  ", "'ll", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u3000", "é", "“", "e\u0301", "日", "½", "🤷", "word"]
    texts = [None, "", *("".join(rnd.choices(pool, k=rnd.randint(0, 14))) for _ in range(20_000)), "\n\n", "x", None]
    whole = plain.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
    encoder = arrow_tokens._Encoder(arrow_tokens.tokenizer_file())
    assert [i.tolist() for i in encoder(pa.array(texts))] == [e.ids for e in whole]


OPERATORS = {
    "outliers": outliers.quality_rules,
    "secrets": lambda d: secrets.attach_secrets(d, secrets.find_secrets(d)),
    "jaccard": jaccard.linked_groups,
    "passages": passages.remove_repeats,
    "repetitions": repetitions.find_repetitions,
    "quality": lambda d: compression.score_quality(d, compression.QualityModel(b"good text", b"bad text", (0.0, 1.0, 1.0))),
    "language": lambda d: language.predict_language(d, _model(d.sparkSession, en="some text to learn from")),
    "tokens": lambda d: arrow_tokens.read_sequences(arrow_tokens.write_sequences(d, arrow_tokens.tokenizer_file())),
    "bytes": lambda d: bytepair.round_trip(d, bytepair.rank_file()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd_docs, no_docs, name):
    rows = OPERATORS[name](odd_docs).collect()
    assert Counter(r.doc_id for r in rows) == {**dict.fromkeys(range(7), 1), 7: 2}
    same = [r for r in rows if r.doc_id == 7]
    if name != "tokens":  # each copy has a place of its own in the token stream
        assert same[0] == same[1]
    assert OPERATORS[name](no_docs).collect() == []


def test_long_sketches_never_differ_more_than_the_sets(spark):
    rnd = np.random.default_rng(7)
    pool = np.unique(rnd.integers(0, 2**63, 9000, dtype=np.uint64))
    sets = [np.sort(rnd.choice(pool[:m], k, replace=False)) for m, k in [(9000, 250), (300, 256), (1300, 1024), (1300, 1025), (5200, 5000), (5200, 4200)]]
    sketches = jaccard._long_sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])).to_pylist()
    rows = spark.createDataFrame(list(enumerate(sketches)), "i int, long array<long>")
    x, y = rows.alias("x"), rows.alias("y")
    found = x.join(y, F.col("x.i") < F.col("y.i")).select("x.i", F.col("y.i").alias("j"), jaccard._long_difference(
        F.col("x.long"), F.col("y.long")).alias("d"))
    for i, j, d in found.collect():
        if 2 * min(len(sets[i]), len(sets[j])) > max(len(sets[i]), len(sets[j])):
            apart = len(np.setxor1d(sets[i], sets[j]))
            assert 0 <= d <= apart and (i, j) != (4, 5) or d > apart / 3


def test_linked_sets_are_in_enough_common_lists(spark):
    """The number of common lists rules out large sets that share a passage, and no linked ones."""
    rng = np.random.default_rng(5)
    rows = []
    for percent in (80, 90):
        ends = jaccard.size_bands(percent)
        for n in [*range(20, 60, 3), 200, 700, 1100, 1490, 1600, 3000]:
            pool = np.sort(rng.integers(0, 1 << 63, 2 * n, dtype=np.uint64) * np.uint64(2))
            pool = rng.permutation(pool)
            fewer, other = n * (100 - percent) // 100, n * (100 - percent) // (100 + percent)
            for a, b in ((pool[:n], pool[fewer:n]), (pool[:n], pool[other:n + other])):
                top = np.searchsorted(ends, max(len(a), len(b)))
                keys = [jaccard._part_keys(np.sort(x), np.array([0, len(x)]), np.array([len(x)]), percent,
                                           int(top - np.searchsorted(ends, len(x))))[1] for x in (a, b)]
                rows.append((percent, len(np.intersect1d(*keys)), len(a), len(b)))
    pairs = spark.createDataFrame(rows, "percent int, shared int, n_a int, n_b int")
    for percent in (80, 90):
        enough = jaccard._share_enough(F.col("shared"), F.col("n_a"), F.col("n_b"), percent)
        assert pairs.where(F.col("percent") == percent).where(~enough).collect() == []
    passage = spark.createDataFrame([(6, 1200, 1250)], "shared int, n_a int, n_b int")
    assert passage.where(jaccard._share_enough(F.col("shared"), F.col("n_a"), F.col("n_b"), 80)).isEmpty()
