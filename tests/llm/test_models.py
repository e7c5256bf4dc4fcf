"""Learnt models: accuracy on held-out texts, and probabilities that sum to one."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm import language_model, languages, mixing, near_duplicates, quality_model, secrets
from fareline.llm.texts import fold_texts, table_of


def test_languages_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = languages.document_languages(spark, sf001).join(truth, "doc_id").where("held_out").toPandas()
    assert (got["lang_pred"] == got["lang"]).mean() > 0.98 and got["score"].between(0, 1).all()


def test_languages_of_odd_rows(spark, odd_documents, no_documents):
    model = languages.learn(odd_documents)
    got = odd_documents.select("doc_id", languages.classifier(spark, model)("text").alias("f")).select("doc_id", "f.*").collect()
    assert {r["doc_id"] for r in got if r["lang_pred"] == languages.UNKNOWN} == {2, 3, 4}
    assert languages.in_known_language(no_documents).count() == 0
    unlearnt = languages.classifier(spark, languages.learn(no_documents))
    assert {r[0] for r in odd_documents.select(unlearnt("text")["lang_pred"]).collect()} == {languages.UNKNOWN}


def test_texts_in_no_learnt_language_are_dropped(spark, sf001):
    documents = table_of(spark, sf001, "documents").select("doc_id", "text", "lang")
    # Made-up texts: Russian, Italian and random consonants.
    random.seed(2)
    odd = ["Вчера вечером мы долго гуляли по берегу реки и говорили о нашем старом доме",
           "Ieri sera abbiamo camminato a lungo lungo il fiume parlando della nostra vecchia casa",
           " ".join("".join(random.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(20))]
    rows = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(odd)], documents.schema)
    kept = languages.in_known_language(documents.unionByName(rows))
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == documents.count()
    model = languages.learn(documents.where("doc_id % 3 > 0"))
    held_out = documents.where("doc_id % 3 = 0").select(languages.classifier(spark, model)("text")["distance"].alias("d"))
    assert held_out.where(f"d > {languages.MOST_DISTANCE}").count() == 0


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    got = quality_model.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.9


def test_quality_without_examples(spark, no_documents, odd_documents):
    statistics = lambda df: df.select("doc_id", quality_model.text_statistics("text")["values"].alias("values"))
    model = quality_model.learn(statistics(no_documents).selectExpr("values", "1 AS label"))
    scores = statistics(odd_documents).select(quality_model.scorer(spark, model)("values")).collect()
    assert {r[0] for r in scores} == {0.5}


def test_probabilities_after_each_word_sum_to_one(spark):
    # Made-up sentences in which some words have regular successors.
    random.seed(1)
    texts = [" ".join(random.choice(["red fish", "blue fish", "old", "new", f"rare{i}"]) for _ in range(20)) for i in range(60)]
    model = language_model.learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = {r["token"]: r for r in model.words.collect()}
    gains = {r["code"]: r["gain"] for r in model.pairs.collect()}
    code = lambda *pair: int(language_model.pair_codes(*(np.array([w]).view(np.uint64) for w in pair)).view(np.int64)[0])
    assert abs(sum(10 ** w["single"] for w in words.values()) + model.unknown - 1) < 1e-9
    assert sum(w["n"] for w in words.values()) == model.total == sum(len(t.split()) + 1 for t in texts)
    assert len(gains) == len({p for t in texts for p in zip(["", *t.split()], [*t.split(), ""])})
    for before, w in words.items():
        total = sum(10 ** (w["backoff"] + other["single"] + gains.get(code(before, token), 0)) for token, other in words.items())
        assert abs(total + 10 ** w["backoff"] * model.unknown - 1) < 1e-9


def test_pairs_move_as_few_large_rows(spark):
    # Made-up texts in which no word occurs twice.
    texts = spark.range(0, 200, 1, 2).selectExpr("concat_ws(' ', transform(sequence(0, 999), i -> concat('w', id * 1000 + i))) AS text")
    schema = "part int, before binary, token binary, n binary"
    assert fold_texts(texts, "text", lambda: language_model.PairCounts(24), schema).count() <= 2 * 24
    model = language_model.learn(texts)
    assert model.pairs.count() == 200 * 1001 and model.dealt_pairs.count() < 1000


def test_scores_do_not_depend_on_what_is_held_in_memory(spark, odd_documents, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(200)
    documents = documents.unionByName(odd_documents.select("doc_id", "text"))
    near, far = (language_model.score_texts(documents, language_model.learn(documents.where("doc_id % 3 > 0"), share)).toPandas()
                 .sort_values(["doc_id", "n_tokens"]) for share in (1e-6, 0.01))
    assert len(near) == documents.count() and (near["n_known"].to_numpy() == far["n_known"].to_numpy()).all()
    for column in ("base_score", "score"):
        assert np.allclose(near[column], far[column], rtol=1e-9)


def test_language_model_on_held_out_documents(spark, sf001):
    got = language_model.document_scores(spark, sf001).where("held_out").toPandas()
    assert got["score"].sum() > got["base_score"].sum()


def test_language_model_on_odd_rows(odd_documents, no_documents):
    for examples in (odd_documents, no_documents):
        got = language_model.score_texts(odd_documents, language_model.learn(examples)).toPandas()
        assert len(got) == odd_documents.count() and np.isfinite(got["score"]).all()
        assert set(got[got["doc_id"].isin([2, 3, 4])]["n_tokens"]) == {1}


def test_secrets_beyond_the_patterns(spark, sf001):
    ratios = secrets.learn(table_of(spark, sf001, "documents"))
    # Made-up credentials, ordinary identifiers and a card number.
    texts = ["key é ghp_x7Kq93LmZpT2vRb8Wc4NsYd6Hf1J end", "internationalization_of_the_content2",
             "pay 4929348385146306 now", 'password = "hunter2hunter"', None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    spans = {r[0]: [tuple(s) for s in r[1]] for r in rows.select(
        "doc_id", secrets.secret_spans(spark, ratios)("text")["spans"]).collect()}
    assert spans == {0: [("random", 6, 38)], 1: [], 2: [], 3: [("assign", 0, 25)], 4: [], 5: []}
    left = [r[0] for r in rows.select(secrets.redaction(spark, ratios)("text")).collect()]
    assert left[0] == "key é [secret] end" and left[3] == '[secret]"' and left[4] is None and left[1] == texts[1]


def test_short_secrets_need_clearer_evidence(spark, sf001):
    ratios = secrets.learn(table_of(spark, os.path.join(os.path.dirname(sf001), "sf0.1"), "documents"))
    # A made-up key of 15 characters, and ordinary words with digits.
    rows = spark.createDataFrame([("a short x7Kq93LmZpT2vRb",), ("room B12 at 10am, utf-8, COVID-19, user_id_2",)], "text string")
    assert [r[0] for r in rows.select(secrets.redaction(spark, ratios)("text")).collect()] == ["a short [secret]", rows.collect()[1][0]]


def test_secrets_in_odd_rows(odd_documents, no_documents):
    assert sorted(secrets.redacted(odd_documents).collect(), key=repr) == sorted(odd_documents.collect(), key=repr)
    assert secrets.redacted(no_documents).collect() == [] and secrets.redacted(no_documents).columns == no_documents.columns


def test_near_duplicates(spark, odd_documents, no_documents):
    # Made-up texts: an original, lightly and heavily edited copies, and unrelated ones.
    random.seed(5)
    base = [f"w{random.randrange(10 ** 6)}" for _ in range(300)]
    edited = lambda n: " ".join("edit" + str(random.random()) if i % (300 // n) == 2 else w for i, w in enumerate(base))
    rows = [(10, " ".join(base)), (11, " ".join(base)), (12, edited(3)), (13, edited(5)), (14, edited(60)), (15, "a b"), (16, "A b!")]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == {10: 10, 11: 10, 12: 10, 13: 10, 14: 14, 15: 15, 16: 15}
    kept = near_duplicates.without_duplicates(odd_documents)
    assert kept.count() == odd_documents.count() - 1 and kept.columns == odd_documents.columns
    assert near_duplicates.without_duplicates(no_documents).count() == 0


def test_near_copies_among_texts_on_one_template(spark):
    # Made-up texts: 176 common words and 24 own ones give a similarity of 0.78; every other text
    # shares 6 of its own words with the one before, which gives 0.83.
    template = " ".join(f"t{i}" for i in range(176))
    own = lambda i: " ".join(f"w{i - i % 2 if k < 6 else i}x{k}" for k in range(24))
    rows = [(i, f"{template} {own(i)}") for i in range(600)]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == {i: i - i % 2 for i in range(600)}


def test_all_links_are_found_in_large_cells(spark, monkeypatch):
    # Made-up sets: copies of one set with random elements replaced, many of them close to the limit.
    monkeypatch.setattr(near_duplicates, "PAIRED", 3)
    random.seed(3)
    sets = [{random.randrange(100, 10 ** 6) if random.random() < 0.11 else i for i in range(60)} for _ in range(150)]
    similar = {(a, b) for a in range(150) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "text_code bigint, shingles array<int>")
    links = near_duplicates.remaining_links(rows.selectExpr("text_code", "text_code AS group"), rows).collect()
    found = {(max(r), min(r)) for r in links}
    assert found <= similar

    def classes(pairs):
        least = list(range(150))
        for _ in range(150):
            for a, b in pairs:
                least[a] = least[b] = min(least[a], least[b])
        return least
    assert classes(found) == classes(similar) and len(set(classes(similar))) > 10


def test_mixing_reaches_its_weights(spark, odd_rows, odd_documents, no_documents):
    rows = [(i, "x" * 100, "big" if i % 10 else "small", i) for i in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, rate int")
    mixed = mixing.mix(documents, {"big": 1, "small": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == documents.columns
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(10_000, rel=0.05)
    assert sorted(mixed.collect()) == sorted(mixing.mix(documents, {"big": 1, "small": 1}).collect())
    assert {tuple(r) for r in mixing.mix(odd_documents).collect()} <= set(odd_rows)
    assert mixing.mix(no_documents).count() == 0


def test_a_tiny_source_with_a_large_weight(spark):
    rows = [(i, "x" * 100, "big") for i in range(20_000)] + [(-1, "y" * 100, "tiny")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), {"big": 1, "tiny": 1})
    assert mixed.where("source = 'tiny'").count() == pytest.approx(10_000, rel=0.05)


def test_unlabelled_documents_with_letters_stay(spark, sf001):
    documents = table_of(spark, sf001, "documents").limit(50).withColumn("lang", F.lit(None).cast("string"))
    rows = documents.unionByName(documents.limit(1).withColumn("text", F.lit("12 34 !")))
    assert languages.in_known_language(rows).count() == documents.where("text RLIKE '[A-Za-z]'").count() > 0


def test_near_copies_that_repeat_a_phrase_are_found(spark):
    # Made-up pairs of texts; one of each repeats its closing words up to a hundred times.
    random.seed(4)
    rows = []
    for i in range(60):
        text = " ".join(f"w{random.randrange(5000)}" for _ in range(300))
        rows += [(2 * i, text), (2 * i + 1, text + (" " + " ".join(text.split()[-6:])) * (10, 40, 100)[i % 3])]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sum(r["class_id"] == r["doc_id"] // 2 * 2 for r in got) == len(rows)
