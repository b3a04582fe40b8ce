"""End-to-end tests for the corpus pipeline, using synthetic data with one case per stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from coldframe.llm import bpe, queries
from tests.llm.support import apply_random_edits, random_text
from tests.support import collect_sorted


def write_tables(folder, texts, toxic_ids, items):
    def write_parquet(name, **columns):
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")

    def to_int64_array(values):
        return pa.array(values, pa.int64())

    ids = to_int64_array(range(len(texts)))
    text_array = pa.array(texts, pa.string())
    nulls = pa.nulls(len(texts), pa.string())
    write_parquet(
        "documents", doc_id=ids, text=text_array, lang=nulls, n_chars=ids, shard=ids
    )
    write_parquet(
        "labels",
        doc_id=ids,
        toxic=to_int64_array(int(n in toxic_ids) for n in range(len(texts))),
    )
    write_parquet(
        "benchmark",
        item_id=to_int64_array(range(len(items))),
        text=pa.array(items, pa.string()),
    )
    return str(folder)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    passage = random_text(rng, 60)
    item = random_text(rng, 25)
    unique_text = random_text(rng, 50)
    clean = [random_text(rng, 150) for _ in range(100)] + [
        f"{passage}|{random_text(rng, 90)}",
        None,
        "",
    ]
    to_drop = [
        clean[0],
        apply_random_edits(rng, clean[1], 2),
        f"{random_text(rng, 40)} {apply_random_edits(rng, item, 3)}",
    ]
    toxic = [f"{random_text(rng, 30)} grumph" for _ in range(15)]
    texts = [*clean, unique_text + passage, *to_drop, *toxic]
    data_dir = write_tables(tmp_path, texts, range(len(texts) - 15, len(texts)), [item])

    tokenized_df = corpus_pipeline.run(spark, data_dir)
    result = bpe.decode(tokenized_df, queries.load_vocabulary())
    expected = [
        (n, text, None if text is None else len(text), n, (text or "").encode())
        for n, text in enumerate([*clean, unique_text])
    ]
    assert (
        collect_sorted(result.select("doc_id", "text", "n_chars", "shard", "decoded"))
        == expected
    )
    assert tokenized_df.where("NOT decoded").isEmpty()


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).count() == 0
