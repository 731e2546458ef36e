"""The corpus pipeline, stage by stage, on documents made up here."""

import random

import corpus_pipeline
from snaphist.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n, letters):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(n))


def test_each_stage_takes_what_it_should_and_leaves_the_rest(spark, scratch):
    texts = {i: prose(i, 90, "abcdefgh" if i % 2 else "stuvwxyz") for i in range(1, 201)}
    passage = "\n".join(prose(900 + k, 14, "abcdefgh") for k in range(5))
    item = prose(950, 40, "abcdefgh")
    texts[11] += "\n" + passage
    texts[151] = f"{texts[151]}\n{passage}\n{prose(960, 20, 'abcdefgh')}"
    texts[153] = texts[13].replace(texts[13].split()[45], "abc", 1)
    texts[155] += " " + item
    texts |= {301: None, 302: "12 34", 303: ""}
    rows = [(i, t, "one" if i % 2 else "two", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, scratch), name)
        assert name == "packing" or docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    language, lines, near, clean, packed = kept.values()
    assert not {301, 302, 303} & set(language) and len(language) >= 195
    assert {11, 13, 151, 153, 155} <= set(language)
    assert set(lines) == set(language) and {i for i in lines if lines[i].text != texts[i]} == {151}
    assert passage not in lines[151].text and lines[151].n_chars == len(lines[151].text)
    assert set(lines) - set(near) == {153}
    assert set(near) - set(clean) == {155}
    assert set(packed) == set(clean)
