import corpus_pipeline


def test_stages_keep_the_columns_and_the_last_packs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, before, odd_dir), "stage")
        assert after.columns == docs.columns
        assert after.count() <= before.count()
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, odd_dir)
    ids = {r["doc_id"] for r in before.select("doc_id").collect()}
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == ids


def test_planted_cases(spark, odd_dir):
    item = spark.read.parquet(f"{odd_dir}/benchmark.parquet").filter("length(text) > 100").first()["text"]
    prose = lambda start: " ".join(f"word{i * i}" for i in range(start, start + 60))
    # Made up: clean texts, one of them three times, too short a text, a benchmark passage and a credential.
    texts = {1: prose(0), 2: prose(100), 3: prose(100), 4: prose(100), 5: "too short", 6: f"{prose(200)} {item} {prose(300)}",
             7: f"{prose(400)} password=hunter2hunter2 {prose(500)}"}
    like = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = [tuple({"doc_id": i, "text": t, "lang": "en", "source": "s", "n_chars": len(t)}[c] for c in like.columns) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, like.schema)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept == [{1, 2, 3, 4, 6, 7}, {1, 2, 6, 7}, {1, 2, 7}, {1, 2, 7}]
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert text[1] == texts[1] and "hunter2" not in text[7] and text[7].startswith(prose(400)) and text[7].endswith(prose(500))
