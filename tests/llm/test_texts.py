"""Text operators against plain Python on small made-up texts, odd rows included."""
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gambit.llm import bpe, language, line_chunks, packing, personal_data, phrases, quality, text_sketch, toxicity

# Made-up texts; the addresses and numbers in them belong to nobody.
ODD = ["", "  \n\t", "one", "it's DON'T 'S we'll ΑΣ İx", "a<|endoftext|>b <|startoftext|>", "½ ² 123 日本語 🙂!!??", "9" * 5000,
       "a@b.c_d@e.f x@y..z", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111-1111 1111 and 4111111111111112", "é🙂 +1 (555) 010-4567 é a@b.co",
       "a" * 3000 + " b\n" * 400]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a null, a repeated row, and columns whose names clash with those that operators add."""
    rows = [(i, t, "x", "s%d" % (i % 2)) for i, t in enumerate(ODD)] + [(99, None, "x", None), (2, "one", "x", "s0")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, source string")


def empty(df):
    return df.limit(0)


def test_tokens_equal_the_tokenizers_library(odd):
    path = bpe.word_vocabulary()
    reference = Tokenizer.from_file(path)
    got = bpe.encode_documents(odd, bpe.load_encoder(path)).collect()
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    assert len(got) == len(ODD) + 2
    for r in got:
        ids = reference.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty(odd), bpe.load_encoder(path)).count() == 0


def test_packing_places_every_token_once(spark, odd):
    rng = random.Random(2)
    rows = [(100 + i, " ".join(rng.choice("abcdefgh") for _ in range(rng.choice([1, 50, 900]))), "s%d" % (i % 3)) for i in range(120)]
    docs = odd.select("doc_id", "text", "source").where("doc_id <> 2").unionByName(
        spark.createDataFrame(rows, "doc_id long, text string, source string"))
    encoder = bpe.load_encoder(bpe.word_vocabulary())
    pieces = packing.pack_documents(docs, encoder, 1, size=256).toPandas()
    whole = {r.doc_id: r.ids + b"\1\0\0\0" for r in bpe.encode_documents(docs, encoder, decode=False).collect()}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own["ids"]) == whole.pop(doc_id)
    assert not whole
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes) and (sizes < 256).sum() <= 8
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
    assert packing.pack_documents(empty(docs), encoder, 1).count() == 0


def test_mixture_stays_near_its_target():
    lengths = [np.full(300, 700), np.full(100, 700)]
    served = np.zeros(2)
    for q, _, _, n in packing.deal(lengths, [768.0, 256.0], [0.0, 0.0]):
        served[q] += n
        if 10_000 < served.sum() < 250_000:
            assert abs(served[0] / served.sum() - 0.75) < 0.1


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (True, kind == 1 and all(int(x) < 256 for x in m[0].split(".")), 13 <= len(digits) <= 19 and luhn(digits),
                    9 <= len(digits) <= 15)[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_personal_data_equals_plain_patterns_and_is_redacted(odd):
    for r in personal_data.with_personal_data(odd, None).collect():
        assert [tuple(s) for s in r.base or []] == plain_spans(r.text or "")
    clean = {r.doc_id: r.text for r in personal_data.redact(odd, None).collect()}
    assert clean[10] == "é🙂 [PHONE] é [EMAIL]" and clean[99] is None and clean[2] == "one"
    assert personal_data.redact(odd, None).columns == odd.columns
    assert personal_data.fit_judge(empty(odd)) is None


def test_other_forms_of_personal_data_are_found(spark):
    # Made-up addresses and numbers; the unmarked forms are as common as the strict ones.
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = []
    for i in range(100):
        rows += [(f"write to {name()}@{name()}.org or call +49 {digits(3)} {digits(7)} today", 0),
                 (f"write to {name()} (at) {name()} (dot) org please", 1), (f"you can call 49 {digits(3)} {digits(7)} today", 1),
                 (f"built on 2024-0{digits(1)}-1{digits(1)} as planned", 2)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, form int")
    found = personal_data.with_personal_data(docs, personal_data.fit_judge(docs)).groupBy("form").agg(F.avg(F.size("spans")).alias("n"))
    assert {r.form: r.n for r in found.collect()} == {0: 2.0, 1: 1.0, 2: 0.0}


def test_counts_are_of_strict_matches(spark, scratch):
    # Made-up numbers; every other text leaves the plus out.
    rng = random.Random(4)
    rows = [(i, f"you can call {'+' * (i % 2)}49 {rng.randrange(100, 999)} {rng.randrange(10 ** 6, 10 ** 7)} today") for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in personal_data.personal_data(spark, scratch).collect()}
    assert any("phone" in got[i].spans for i in range(0, 200, 2))
    for i, text in rows:
        assert (got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone) == (0, 0, 0, i % 2)


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(f"shared line number {i} of the passage" for i in range(40))
    long_line = "a line of many words that says the same thing " * 8
    own = lambda i: "\n".join(f"own words {i} {k} that nobody else has" for k in range(12))
    rows = [(1, own(1) + "\n" + passage), (2, own(2) + "\n" + passage + "\n" + own(3)), (3, long_line + "\n" + own(4)),
            (4, own(5) + "\n" + long_line), (5, None), (6, ""), (7, own(6)), (None, passage)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, chunks string")
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs).collect()}
    before = dict(rows)
    assert {i: got[i] for i in (1, 3, 5, 6, 7, None)} == {i: before[i] for i in (1, 3, 5, 6, 7, None)}
    assert got[4] == own(5) and all(x in got[2] for x in own(2).split("\n")[:8])
    assert len(got[2]) < len(own(2) + own(3)) + len(passage) / 2
    assert line_chunks.remove_repeated_chunks(docs).columns == docs.columns
    assert line_chunks.remove_repeated_chunks(empty(docs)).count() == 0


def test_short_passages_are_removed_whole(spark):
    rng = random.Random(8)
    line = lambda words: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.choice([2, 6]))) for _ in range(words))
    rows, want = [], {}
    for n in (2, 3, 5, 10) * 5:
        passage = [line(-(-50 // n)) for _ in range(n)] + [line(2)]
        for keeps in (True, False):
            before, after = [line(9) for _ in range(rng.randrange(1, 5))], [line(9) for _ in range(rng.randrange(1, 5))]
            want[len(rows)] = "\n".join(before + passage * keeps + after)
            rows.append((len(rows), "\n".join(before + passage + after)))
    same = [line(9)] * 30
    rows.append((len(rows), "\n".join(same)))
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    last = got.pop(len(rows) - 1)
    assert got == want
    assert 50 <= len(last.split()) < 100


def pieces(text):
    """Runs of up to twelve words that end with a telling word, worked out word by word."""
    found, run = set(), []
    for m in re.finditer(r"\S{1,40}", text):
        run.append(m)
        ends = m[0][-1] in ".,;:!?dy" or len(run) == 12 or not text[m.end():m.end() + 1].isspace() or not text[m.end():].strip()
        if ends:
            found.add(text[run[0].start():m.end()])
            run = []
    return found


def test_sketches_recover_which_paragraphs_differ(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abdlmny,") for _ in range(3))
    texts = [" ".join(word() for _ in range(rng.choice([0, 1, 5, 40, 400, 3000]))) + rng.choice(["", "\n "]) for _ in range(40)] + ["é🙂x" * 90, None]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (None, "x")], "doc_id long, text string")
    rows = text_sketch.fingerprint_documents(docs).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) + 1 and len(got) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""  # the smallest id is followed by the largest
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for near, other in ((got[i].near_edited, edited), (got[i].near_next, following)):
            a, b = pieces(text), pieces(other)
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    assert text_sketch.fingerprint_documents(empty(docs)).count() == 0


def test_differing_digests_are_returned(spark):
    sets = [(range(0), range(0)), (range(5), range(5)), (range(300), range(100, 320)), (range(0), range(2000)), (range(3000), range(1, 3000))]
    rows = spark.createDataFrame([(i, list(map(str, a)), list(map(str, b))) for i, (a, b) in enumerate(sets)], "pair int, x array<string>, y array<string>")
    digest = lambda c: F.transform(c, lambda x: text_sketch._checked(F.xxhash64(x)))
    got = {r.pair: r for r in text_sketch.differences(rows.select("pair", digest("x").alias("a"), digest("y").alias("b")), ["pair"])
           .join(rows.select("pair", digest("x").alias("a"), digest("y").alias("b")), "pair").collect()}
    for i in range(len(sets)):
        a, b = set(got[i].a), set(got[i].b)
        assert sorted((d.digest, d.sign) for d in got[i].differing) == sorted([(d, 1) for d in a - b] + [(d, -1) for d in b - a])


def test_mixed_cells_that_pass_the_check_are_not_counted(spark):
    # Made-up digests: a, b and c share a cell of the first row only, and together they look like a single digest there.
    cells = lambda k: F.lit(k << 48 | k << 32 | 1 << 16)
    made = lambda k: text_sketch._checked(F.xxhash64("id", F.lit(k)).bitwiseAND(F.lit(~(3 << 48 | 3 << 32 | 3 << 16))).bitwiseOR(cells(k)))
    mixed = F.col("a").bitwiseXOR(F.col("b")).bitwiseXOR(F.col("c"))
    rows = spark.range(1_000_000).select("id", made(0).alias("a"), made(1).alias("b"), made(2).alias("c")).where(text_sketch._checked(mixed) == mixed).collect()
    assert rows
    pairs = spark.createDataFrame([(r.id, [r.a, r.b], [r.c]) for r in rows], "id long, a array<long>, b array<long>")
    got = {r.id: r.differing for r in text_sketch.differences(pairs, ["id"]).collect()}
    for r in rows:
        assert sorted((d.digest, d.sign) for d in got[r.id]) == sorted([(r.a, 1), (r.b, 1), (r.c, -1)])


def test_phrases_are_counted_in_little_memory():
    rng = random.Random(7)
    # Made-up words.
    text = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(500_000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 100, "text": [text[i * 30_000:(i + 1) * 30_000] for i in range(100)]})
    tracemalloc.start()
    assert sum(1 for _ in phrases._count(4, np.zeros(0, np.uint64))([batch])) > 1
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "FIT_ROWS", 20)
    rows = [(i, "the words of a common language", "en") for i in range(2000)] + [(i, "rzadki jest ten drugi", "pl") for i in range(2000, 2010)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert list(language.fit_languages(docs).languages) == ["en", "pl"]


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label, least in ((quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.93)):
        rows = job(spark, folder).join(labels, "doc_id").where(F.col("held_out") & F.col(label).isNotNull())
        assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = language.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null")
    assert rows.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_classifiers_take_odd_rows_and_no_labels(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert odd.select(quality.quality_score(quality.fit_quality(odd, labels), odd).alias("s")).where("s between 0 and 1").count() == len(ODD) + 2
    one_sided = spark.createDataFrame([(i, 0) for i in range(len(ODD))], "doc_id long, quality int")
    for useless in (labels, one_sided):
        assert quality.keep_good_documents(odd, quality.fit_quality(odd, useless)).count() == len(ODD) + 2
    assert toxicity.score_toxicity(odd, toxicity.fit_toxicity(odd, labels)).where("score between 0 and 1").count() == len(ODD) + 2
    known = odd.withColumn("lang", F.lit("en"))
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(odd, language.fit_languages(known)).collect()}
    assert found[0] == found[99] == found[6] == "und"
