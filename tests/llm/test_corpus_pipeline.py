import corpus_pipeline


def test_each_stage_decides_over_what_the_one_before_kept(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    base = docs.where("doc_id = 0").first()
    # Made up for this test: a copy, texts without letters, and a credential.
    odd = [(9001, base.text, "fr", "x", 1), (9002, None, None, None, None), (9003, "12 34", None, "x", 5), (9004, 'The key of the house and the token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"', "en", "x", 1)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    counts, columns = [docs.count()], docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        if name == "secrets":
            assert "<secret>" in docs.where("doc_id = 9004").first().text
        if name != "pieces":
            assert docs.columns == columns
    assert counts[1] == counts[0] - 2 and counts[1] > counts[2] >= counts[3] == counts[4] == counts[5] > 0.8 * counts[0]
    assert docs.where("doc_id = 9001").count() == 0 and docs.where("doc_id = 0").count() == 1


def test_stages_on_no_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0


def test_documents_without_an_id_of_their_own_are_kept(spark, small, tmp_path):
    """Null and shared ids cost no text; copies go, and a leak or a secret is found whatever the id."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    item = spark.read.parquet(f"{small}/benchmark.parquet").first().text
    # Made up for this test: short notes, copies, a leaked item and a credential, with missing and shared ids.
    texts = [
        (None, "A first note about rivers, boats and the people who live on them."),
        (None, "Another text that speaks of mountains in winter and of nothing else."),
        (7, "Recipes for bread need flour, water, salt and a good deal of time."),
        (7, "The timetable of night trains changes twice a year, as everyone knows."),
        (7, "The timetable of night trains changes twice a year, as everyone knows."),
        (7, f"Before the exam they read this: {item}"),
        (None, 'Somebody left a note in the drawer, with password = "horse-battery" and no name under it.'),
    ]
    given = spark.createDataFrame([(i, text, "en", "x", len(text)) for i, text in texts], docs.schema)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, given, small).write.parquet(f"{tmp_path}/{number}")
        given = spark.read.parquet(f"{tmp_path}/{number}")
    kept = [(i, text.replace("horse-battery", "<secret>")) for i, text in texts]
    assert sorted(((r.doc_id or 0, r.text) for r in given.collect())) == sorted((i or 0, text) for i, text in (*kept[:4], kept[6]))
