"""The corpus pipeline from raw documents to packed sequences, on small made-up tables."""
import random

import numpy as np

import corpus_pipeline
from gambit.llm import bpe, packing
from gambit.sources.tables import read_table


def made_up_tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars long, ids string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_keeps_rows_and_columns_it_should(spark, scratch):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    passage, base = "\n".join(text(12) for _ in range(8)), text(80)
    # Made-up address; it belongs to nobody.
    texts = [text(60), base, base + " more", text(30) + "\n" + passage, text(30) + "\n" + passage, "write to a@b.example today " + text(40), None, "", " \n", text(60)]
    docs = [(i, t, "xyz"[i % 3] if i % 4 else None, len(t or ""), "clash") for i, t in enumerate(texts)] + [(None, text(20), "x", 0, None), (9, texts[9], "x", 0, "clash")]
    made_up_tables(spark, scratch, docs, [])
    rows, kept = read_table(spark, scratch, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch).checkpoint()
        assert sorted(rows.columns) == sorted(["doc_id", "text", "source", "n_chars", "ids"])
        kept[name] = {r.doc_id: r.text for r in rows.collect()}
    assert set(kept["quality"]) == {*range(10), None}  # without labels nothing is judged
    assert kept["repeated passages"][3] == texts[3] and passage not in kept["repeated passages"][4]
    assert 2 not in kept["near copies"] and {0, 1, 6, 7, 8, 9, None} <= set(kept["near copies"])
    assert "[EMAIL]" in kept["personal data"][5] and "@" not in kept["personal data"][5]
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.collect()} == set(kept["personal data"])


def test_no_documents(spark, scratch):
    made_up_tables(spark, scratch, [], [(1, 1, 0)])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_packing_keeps_the_mixture_over_several_bins(spark, monkeypatch):
    monkeypatch.setattr(packing, "BIN_TOKENS", 20_000)
    rng = random.Random(7)
    text = lambda: " ".join(rng.choice("abcdefgh") for _ in range(rng.choice([50, 400])))
    docs = spark.createDataFrame([(i, text(), "big" if i % 4 else "small") for i in range(600)], "doc_id long, text string, source string")
    encoder = bpe.load_encoder(bpe.word_vocabulary())
    pieces = packing.pack_documents(docs, encoder, 1, size=256).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert (pieces["sequence_id"] // 2**32).nunique() > 3
    whole = pieces.groupby("doc_id").agg({"length": "sum", "doc_tokens": "first"})
    assert len(whole) == 600 and (whole["length"] == whole["doc_tokens"]).all()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    small = np.cumsum(np.where(pieces["source"] == "small", pieces["length"], 0)) / np.cumsum(pieces["length"])
    share = small.iloc[-1]
    assert (np.abs(small.iloc[len(small) // 5 :] - share) < 0.25 * share).all()
