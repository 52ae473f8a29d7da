"""The corpus pipeline: every stage's decision takes effect and clean documents stay."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from tests.llm.documents import prose
from tests.test_plans import plan_of


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch_dir):
    rnd = random.Random(11)
    clean = {i: prose(rnd, 80, 9_000) for i in range(30)}
    passage = " ".join(prose(rnd, 20, 9_000).split())
    planted = {
        100: clean[0],  # a copy
        101: clean[1] + " x",  # a near copy
        102: prose(rnd, 80, 9_000) + " " + passage,  # holds a benchmark item
        103: "too short",
        104: None,
        105: "same words again and again here now ok " * 20,
    }
    rows = [(doc, text, "en", len(text or "")) for doc, text in {**clean, **planted}.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars bigint")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 1), (2, 1)], "doc_id bigint, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch_dir)
        assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == clean
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(clean)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch_dir).count() == 0


def test_a_copy_leaves_no_short_lines_behind(spark):
    text = "a first line of seven different words\nThe end.\nAll rights reserved."
    docs = spark.createDataFrame([(1, text), (2, text), (3, "something else")], "doc_id bigint, text string")
    left = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in left.collect()} == {1: text, 3: "something else"}


def test_documents_without_an_id_of_their_own_are_judged_by_their_text(spark, scratch_dir):
    rnd = random.Random(12)
    passage, one, two, three, four = (" ".join(prose(rnd, 60, 9_000).split()) for _ in range(5))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, passage), (None, one), (5, f"{two} {passage}"), (5, two)]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), scratch_dir)
    assert {tuple(r) for r in clean.collect()} == {(None, one), (5, two)}
    rows = [(None, one), (None, one.upper()), (None, two), (3, two.upper()), (4, three), (4, three.upper()), (3, four), (2, four.upper())]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    got = [tuple(r) for r in kept.collect()]
    assert sorted((doc or 0, text.lower()) for doc, text in got) == sorted([(0, one), (3, two), (4, three), (2, four)])


def test_near_duplicates_are_dropped_with_one_exchange_of_the_texts_and_no_broadcast(spark):
    rnd = random.Random(13)
    docs = spark.createDataFrame([(i, prose(rnd, 30, 9_000)) for i in range(5)], "doc_id bigint, text string")
    plan = plan_of(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, ""))
    assert "BroadcastHashJoin" not in plan
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert len([columns for columns in exchanged if re.search(r"\btext#", columns)]) == 1


def test_benchmark_leaks_are_dropped_without_an_exchange_of_the_texts(spark, scratch_dir):
    rnd = random.Random(14)
    spark.createDataFrame([(1, prose(rnd, 20, 9_000))], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(i, prose(rnd, 30, 9_000)) for i in range(5)], "doc_id bigint, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")  # as if there were many documents
    try:
        plan = plan_of(corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert not [columns for columns in exchanged if re.search(r"\btext#", columns)]
