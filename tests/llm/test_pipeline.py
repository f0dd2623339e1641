"""End-to-end tests for the corpus pipeline. The password is a dummy value."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from milepost.llm.queries import TOKENIZER_FILE
from milepost.session import checkpoint_to_parquet
from tests.llm.corpus import make_documents, generate_text


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    syllables = {"en": "th er on an in st", "fr": "é eau que le oi ç"}
    rows = [
        (
            n,
            generate_text(rng, 80, syllables[lang]),
            lang,
            ("web", "books", None)[n % 3],
        )
        for n, lang in enumerate(["en", "fr"] * 30)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, "1234 5678"),
        (None, generate_text(rng, 80, syllables["en"])),
    ]
    rows += [
        rows[0],
        (103, rows[0][1] + " ston", None, "web"),
        (104, rows[1][1].upper().lower()),
    ]
    rows += [
        (
            105,
            generate_text(rng, 9_000, syllables["en"]) + " password=hunter2hunter2",
            None,
            "a",
        )
    ]
    outputs = {"input": make_documents(spark, rows)}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = checkpoint_to_parquet(
            stage(spark, [*outputs.values()][-1], "unused")
        )
    ids = {
        name: Counter(row.doc_id for row in docs.collect())
        for name, docs in outputs.items()
    }

    *intermediate_dfs, packed = outputs.values()
    assert all(docs.dtypes == outputs["input"].dtypes for docs in intermediate_dfs)
    assert ids["input"] - ids["language_id"] == Counter([100, 101, 102])
    assert ids["language_id"] - ids["near_duplicates"] == Counter([None, 0, 103, 104])
    assert ids["secret_scan"] == ids["near_duplicates"]
    assert (
        outputs["source_mix"].filter("doc_id = 105").first().text.endswith(" [SECRET]")
    )
    assert set(ids["source_mix"]) <= set(ids["secret_scan"])
    assert max(ids["source_mix"].values()) == 2
    assert (
        Counter(row.doc_id for row in packed.filter("piece = 0").collect())
        == ids["source_mix"]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and packed.columns[-2:] == ["sequence_id", "offset"]


def test_exported_sequences_contain_token_ids_of_redacted_texts(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 90 * n) + " password=hunter2hunter2", "en", "web")
        for n in range(1, 25)
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.export(spark, str(tmp_path), str(tmp_path / "out"))
    docs, chunks, sequences = (
        pq.read_table(tmp_path / "out" / name)
        for name in ("documents", "pieces", "sequences")
    )
    ids = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in sequences.to_pylist()
    }
    actual = defaultdict(list)
    for chunk in chunks.sort_by("piece").to_pylist():
        chunk_tokens = ids[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
        actual[chunk["doc_id"], chunk["copy"]] += chunk_tokens.tolist()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    texts = [(doc["doc_id"], doc["text"]) for doc in docs.to_pylist()]
    expected = [
        (n, [*tokenizer.encode(t, add_special_tokens=False).ids, 0]) for n, t in texts
    ]
    assert sorted((doc_id, tokens) for (doc_id, _), tokens in actual.items()) == sorted(
        expected
    )
    assert len(texts) > len(rows) and all(
        text.endswith("[SECRET]") for _, text in texts
    )
