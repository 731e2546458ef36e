"""Token files against the tokenizer itself, on rows made up here."""

import os
import random
import struct
import zlib

import pytest
from pyarrow import orc

from snaphist.llm.token_files import ByteLevelEncoder, read_token_files, token_index, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "\n", "a  b", "a \n b\n", "don't, É. x.\ty", "日本 語.", " x \u0085", "a" * 3000, "<|endoftext|> x<|endoftext|>", "İ. Σς, ’s 's", "12 3.4, ., . .."]


def plain(texts, end):
    from tokenizers import Tokenizer

    tokenizer, start, rows = Tokenizer.from_file(TOKENIZER), 0, []
    for text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end]
        rows.append((start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    return rows


def test_words_give_the_ids_of_whole_texts():
    encoder, rng = ByteLevelEncoder(TOKENIZER), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("aébZ 's.,\n\t 9—İσ \x1c😀 ") for _ in range(rng.randint(0, 14)))
        assert encoder.encode(text) == encoder.whole(text).tobytes(), repr(text)


def test_files_give_every_document_back(spark, scratch):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choice(["one", "two,", "three."]) for _ in range(rng.randint(1, 90))) for _ in range(500)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, ids string, start string").repartition(7)
    write_token_files(docs, TOKENIZER, scratch + "/t", 2)
    found = {r[0]: tuple(r)[1:] for r in token_index(read_token_files(spark, scratch + "/t")).collect()}
    assert found == dict(enumerate(plain(texts, 2)))
    assert [r.start for r in read_token_files(spark, scratch + "/t").where("doc_id = 77").collect()] == [found[77][0]]


def test_large_files_have_several_stripes(spark, scratch):
    docs = spark.range(30000).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 40), x -> cast(hash(id, x) as string))) as text").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        write_token_files(docs, TOKENIZER, scratch + "/t", 2, stripe_bytes=1 << 20)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    (name,) = [n for n in os.listdir(scratch + "/t") if n.endswith(".orc")]
    file = orc.ORCFile(f"{scratch}/t/{name}")
    assert file.nstripes > 1 and file.nrows == 30000
    ids = [i for n in range(file.nstripes) for i in file.read_stripe(n, ["doc_id"]).column(0).to_pylist()]
    assert ids == list(range(30000))


@pytest.mark.parametrize("rows", [[], [(None, "a"), (None, "a"), (1, None), (1, "b")]])
def test_tables_without_rows_or_with_repeated_ids(spark, scratch, rows):
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, scratch + "/t", 2)
    found = token_index(read_token_files(spark, scratch + "/t")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows]
