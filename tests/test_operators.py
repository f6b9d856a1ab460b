"""Edge cases of the column operators, and brute-force checks of the
distributed ordering, interval-join and store operators."""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.functions.labels import class_tag, decode_label
from moodwire.functions.text import clean_text, tokens
from moodwire.operators import ordering, topic
from moodwire.operators import tokens as tok
from moodwire.operators import windows as win
from moodwire.operators.store import KeyedStore, first_n, latest_per_key, page, write_id_for
from moodwire.plans.store import SCORED_POST_SCHEMA
from moodwire.sources import training_csv as csv


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, "f.csv", i + 1, l) for i, l in enumerate(lines)],
                                 "line_id long, file string, line_no long, line string")


def test_csv_keeps_only_six_field_lines(spark):
    lines = ['"0","1","d","q","u","bad, day"', '"4","2","d","q","u","good"', '"4","3","short"',
             '"0","4","d","q","u","long","extra"', '"x","5","d","q","u","badlabel"', '"2","6","d","q","u",""']
    df = lines_df(spark, lines)
    scanned = {r.line_id: r for r in csv.csv_scan(df).collect()}
    assert sorted(scanned) == [1, 2, 5, 6]
    assert scanned[1].c5 == "bad, day" and scanned[6].c5 is None
    valid = {r.line_id: (r.label, r.text) for r in csv.valid_examples(df).collect()}
    assert valid == {1: (0, "bad, day"), 2: (4, "good")}
    reasons = {r.line_id: r.reason for r in csv.quarantined_lines(df).collect()}
    assert reasons == {3: "malformed", 4: "malformed", 5: "bad_label", 6: "missing_text"}


def test_csv_quotes_carriage_return_and_labels(spark):
    lines = ['"4","1","d","q","u","say ""hi"", ok"', '4,2,d,q,u,plain text\r', '" 4","3","d","q","u","t"',
             '"4","4","d","q","u","bad"quote"', '"4","5","d","q","u","open', '"4.0","6","d","q","u","t"',
             '"99999999999","7","d","q","u","t"', '"-3","8","d","q","u","t"', 'a"b,9,d,q,u,t']
    got = {r.line_id: r for r in csv.classify_lines(lines_df(spark, lines)).collect()}
    assert got[1].text == 'say "hi", ok' and got[1].reason is None
    assert got[2].text == "plain text" and got[2].label == 4
    assert got[3].label == 4
    assert got[4].reason == "malformed" and got[5].reason == "malformed"
    assert got[6].reason == "bad_label" and got[7].reason == "bad_label"
    assert got[8].label == -3
    assert got[9].reason == "bad_label"


def test_topic_filter_cases(spark):
    rows = [("en", "hello", ["USA"], True), ("en", "TRUMP speaks", [], True), ("en", "it's trump", None, True),
            ("en", "trump", ["usa"], True), ("en", "trump, again", [], False), ("en", "#trump", ["trump"], False),
            ("en", "news\ntrump", [], False), ("en", "#usa today", [], False), ("es", "trump", ["usa"], False),
            ("EN", "trump", [], False), (None, "trump", [], False), ("en", None, [None, "usa2026"], False)]
    df = spark.createDataFrame([(i, *r[:3]) for i, r in enumerate(rows)],
                               "id int, lang string, text string, hashtags array<string>")
    kept = sorted(r.id for r in topic.topic_filter(df).collect())
    assert kept == [i for i, r in enumerate(rows) if r[3]]


def test_tokenizer_cases(spark):
    cases = [("A  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), (" ", []),
             ("a\tb\nc", ["a", "b", "c"]), ("Good, day!", ["good,", "day!"]), ("x y", ["x y"]),
             ("a\u000bb\fc\r", ["a", "b", "c"])]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "id int, text string")
    got = {r.id: r.t for r in df.select("id", tokens("text").alias("t")).collect()}
    for i, (_, expected) in enumerate(cases):
        assert got[i] == expected, cases[i]


def test_stop_words_keep_order_and_repeats(spark):
    stop = ["not", "the", ""]
    df = spark.createDataFrame([(1, "not good"), (2, "The, the"), (3, "good  good")], "request_id int, text string")
    kept = tok.without_stop_words(tok.token_rows(df, ["request_id"]), stop)
    got = sorted((r.request_id, r.position, r.token) for r in kept.collect())
    assert got == [(1, 2, "good"), (2, 1, "the,"), (3, 1, "good"), (3, 3, "good")]


def test_hash_buckets_match_known_values(spark):
    df = spark.createDataFrame([("",), ("a",), ("good",), ("café",), ("bad",), ("happy",)], "token string")
    got = {r.token: r.bucket for r in tok.token_buckets(df).collect()}
    assert got == {"": 372, "a": 467, "good": 168, "café": 61, "bad": 956, "happy": 347}


def test_clean_text_and_labels(spark):
    df = spark.createDataFrame([(1, "a\r\nb\tc\n\nd's", "Positive", 4.0), (2, None, None, 1.0),
                                (3, 'q"\\ é\f', "positive", 2.0)], "id int, t string, c string, p double")
    got = {r.id: r for r in df.select("id", clean_text("t").alias("ct"), class_tag("c").alias("tag"),
                                      decode_label("p").alias("name")).collect()}
    assert got[1].ct == "a b c  d's" and got[2].ct is None and got[3].ct == 'q"\\ é '
    assert [got[i].tag for i in (1, 2, 3)] == ["primary", "danger", "danger"]
    assert [got[i].name for i in (1, 2, 3)] == ["Positive", None, "Neutral"]
    twice = df.select(clean_text(clean_text("t")).alias("a"), clean_text("t").alias("b")).collect()
    assert all(r.a == r.b for r in twice)


def test_sliding_windows_hold_each_post_four_times(spark):
    df = spark.createDataFrame([(1, 0), (2, 14), (3, 15)], "status_id int, s long") \
        .withColumn("created_at", F.timestamp_seconds(F.lit(1704067200) + F.col("s")))
    got = {}
    for r in win.with_windows(df).collect():
        got.setdefault(r.status_id, []).append(int(r.window_start.timestamp()) - 1704067200)
    assert sorted(got[1]) == [-45, -30, -15, 0]
    assert sorted(got[2]) == [-45, -30, -15, 0]
    assert sorted(got[3]) == [-30, -15, 0, 15]


def test_sequence_numbers_equal_row_number_with_hot_copies(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ID_CHUNK", 7)
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 30), rnd.randint(0, 5)) for _ in range(400)] + [(3, 3)] * 150
    df = spark.createDataFrame(rows, "a int, b int")
    got = ordering.sequence_numbers(df, ["a", "b"], partitions=4).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, len(rows) + 1))
    expected = df.select("a", "b", F.row_number().over(Window.orderBy("a", "b")).alias("id"))
    assert sorted((r.id, r.a, r.b) for r in got) == sorted((r.id, r.a, r.b) for r in expected.collect())


def test_previous_in_order_equals_lag(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["hot"] * 8 + ["a", "b"]), rnd.randint(0, 50)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, t int")
    got = ordering.previous_in_order(df, ["g"], ["t", "id"], "t", "prev", partitions=5)
    expected = df.withColumn("prev", F.lag("t").over(Window.partitionBy("g").orderBy("t", "id")))
    assert sorted(got.select("id", "prev").collect()) == sorted(expected.select("id", "prev").collect())
    glob = ordering.previous_in_order(df, [], ["t", "id"], "id", "prev", partitions=5)
    exp_glob = df.withColumn("prev", F.lag("id").over(Window.orderBy("t", "id")))
    assert sorted(glob.select("id", "prev").collect()) == sorted(exp_glob.select("id", "prev").collect())


def test_interval_join_equals_brute_force(spark):
    rnd = random.Random(11)
    rows = spark.createDataFrame([(i, rnd.randint(0, 1000)) for i in range(200)], "rid int, s long") \
        .withColumn("received_at", F.timestamp_seconds("s"))
    ivs = []
    for j in range(30):
        hi = rnd.randint(0, 1100)
        # From a second to a year long, so that every bucket width is used.
        lo = None if j % 7 == 0 else hi - rnd.choice([0, 1, 10, 300, 5000, 100_000, 3_000_000, 30_000_000])
        ivs.append((j, lo, hi))
    intervals = spark.createDataFrame(ivs, "iid int, lo_s long, hi_s long") \
        .withColumn("lo", F.timestamp_seconds("lo_s")).withColumn("hi", F.timestamp_seconds("hi_s"))
    got = ordering.interval_join(rows, "received_at", intervals, "lo", "hi")
    pairs = sorted((r.rid, r.iid) for r in got.collect())
    brute = sorted((rid, j) for rid, s in [(r.rid, r.s) for r in rows.collect()]
                   for j, lo, hi in ivs if s <= hi and (lo is None or s > lo))
    assert pairs == brute
    assert ordering.interval_join(rows.where("false"), "received_at", intervals, "lo", "hi").count() == 0
    assert ordering.interval_join(rows, "received_at", intervals.where("false"), "lo", "hi").count() == 0


def test_keyed_store_upsert_latest_wins_and_is_idempotent(spark, scratch_dir):
    st = KeyedStore(spark, scratch_dir, SCORED_POST_SCHEMA, ["status_id"], ["received_at"]).create_if_absent()
    assert st.read().count() == 0
    schema = "status_id long, created_at timestamp, received_at timestamp, created_sec long, text string, sentiment string"
    ts = F.timestamp_seconds
    first = spark.createDataFrame([(1, "a", "Positive", 1), (2, "b", None, 1)], "id long, t string, s string, r long") \
        .select(F.col("id").alias("status_id"), ts(F.lit(0)).alias("created_at"), ts("r").alias("received_at"),
                F.lit(0).cast("long").alias("created_sec"), F.col("t").alias("text"), F.col("s").alias("sentiment"))
    second = first.where("status_id = 1").withColumn("text", F.lit("a2")).withColumn("received_at", ts(F.lit(5)))
    assert st.upsert(first, write_id_for(1))
    assert not st.upsert(first, write_id_for(1))
    st.upsert(second, write_id_for(2))
    got = {r.status_id: (r.text, r.sentiment) for r in st.read().collect()}
    assert got == {1: ("a2", "Positive"), 2: ("b", None)}
    assert st.log().count() == 3
    assert st.compact() == write_id_for(2)
    assert st.compact() == write_id_for(2)
    third = first.where("status_id = 2").withColumn("text", F.lit("b3")).withColumn("received_at", ts(F.lit(9)))
    st.upsert(third, write_id_for(3))
    got = {r.status_id: (r.text, r.sentiment) for r in st.read().collect()}
    assert got == {1: ("a2", "Positive"), 2: ("b3", None)}
    # The log is never pruned; the base covers writes up to the second.
    assert st.log().count() == 4
    base = spark.read.schema(schema).parquet(f"{scratch_dir}/base/write_id={write_id_for(2)}")
    assert base.count() == 2


def test_keyed_store_matches_last_write_wins_across_compactions(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    st = KeyedStore(spark, scratch_dir, schema, ["k"]).create_if_absent()
    rnd = random.Random(11)
    expected = {}
    for n in range(1, 7):
        # Keys repeat across writes, and None stands for a missing key.
        batch = {rnd.choice([None, 1, 2, 3, 4, 5, 6]): f"w{n}-{i}" for i in range(4)}
        st.upsert(spark.createDataFrame(list(batch.items()), schema), write_id_for(n))
        expected.update(batch)
        if n in (2, 5):
            st.compact()
        got = sorted(((r.k, r.v) for r in st.read().collect()), key=lambda kv: (kv[0] is not None, kv[0] or 0))
        assert got == sorted(expected.items(), key=lambda kv: (kv[0] is not None, kv[0] or 0))


def test_first_n_and_pages(spark):
    import pytest
    df = spark.createDataFrame([(k, f"t{k}") for k in random.Random(3).sample(range(1000), 120)],
                               "tw_id long, tw_text string")
    keys = sorted(r.tw_id for r in df.collect())
    assert [r.tw_id for r in first_n(df, 7).collect()] == keys[:7]
    assert first_n(df, 0).count() == 0
    with pytest.raises(ValueError):
        first_n(df, -1)
    p3 = page(df, 3, 25).orderBy("position").collect()
    assert [r.position for r in p3] == list(range(51, 76))
    assert [r.tw_id for r in p3] == keys[50:75]
    assert page(df, 9, 25).count() == 0


def test_pages_number_all_rows_in_key_order(spark):
    keys = random.Random(5).sample(range(5000), 300)
    df = spark.createDataFrame([(k, f"t{k}") for k in keys], "tw_id long, tw_text string").repartition(7)
    rows = [(n, k, f"t{k}") for n, k in enumerate(sorted(keys), 1)]
    for number in (1, 4, 8, 9):
        got = [tuple(r) for r in page(df, number, 40).orderBy("position").collect()]
        assert got == rows[(number - 1) * 40:number * 40]
        # The same where ranges of keys must be divided, more than once at the dense end.
        uneven = df.unionByName(df.select((F.col("tw_id") * 10 ** 12).alias("tw_id"), "tw_text").where("tw_id > 0"))
        expected = rows + [(len(rows) + n, k * 10 ** 12, f"t{k}") for n, k in enumerate(sorted(k for k in keys if k), 1)]
        got = [tuple(r) for r in page(uneven, number, 40, range_rows=50).orderBy("position").collect()]
        assert got == expected[(number - 1) * 40:number * 40]


def test_windows_count_a_status_once_whatever_its_panes(spark):
    rows = [(1, 0), (1, 0), (1, 20), (1, 100), (2, 44), (2, 61), (3, 7), (4, 59), (4, 60)]
    df = spark.createDataFrame(rows, "status_id long, at int").select("status_id", F.timestamp_seconds("at").alias("created_at"))
    expected = {}
    for start in range(-45, 120, 15):
        held = [s for s, at in rows if start <= at < start + 60]
        if held:
            expected[start] = (len(held), len(set(held)))
    got = win.window_counts(df).select(F.unix_seconds("window_start"), "rows", "posts").collect()
    assert {r[0]: (r.rows, r.posts) for r in got} == expected


def test_store_accepts_later_runs(spark, scratch_dir):
    st = KeyedStore(spark, scratch_dir, T.StructType().add("k", T.IntegerType()).add("v", T.StringType()), ["k"])
    rows = lambda **kv: spark.createDataFrame([(int(k[1:]), v) for k, v in kv.items()], st.schema)
    read = lambda: {r.k: r.v for r in st.read().collect()}
    assert st.upsert(rows(k1="a", k2="b")) and st.upsert(rows(k2="c", k3="d"))
    assert read() == {1: "a", 2: "c", 3: "d"}
    assert st.upsert(rows(k2="c", k3="d")) and read() == {1: "a", 2: "c", 3: "d"}
    # A write that failed half-way is not seen, and its retry adds the rows once.
    rows(k9="lost").write.parquet(f"{scratch_dir}/log/write_id={write_id_for(9)}/attempt=failed")
    os.remove(f"{scratch_dir}/log/write_id={write_id_for(9)}/attempt=failed/_SUCCESS")
    assert 9 not in read()
    assert st.upsert(rows(k9="kept"), write_id_for(9)) and read()[9] == "kept" and st.log().where("k = 9").count() == 1
    assert st.compact() == write_id_for(9)
    with pytest.raises(ValueError):
        st.upsert(rows(k4="late"), write_id_for(7))
    assert st.upsert(rows(k4="next")) and read() == {1: "a", 2: "c", 3: "d", 4: "next", 9: "kept"}


def test_two_writers_at_once_are_both_kept(spark, scratch_dir, monkeypatch):
    st = KeyedStore(spark, scratch_dir, T.StructType().add("k", T.IntegerType()).add("v", T.StringType()), ["k"])
    rows = lambda **kv: spark.createDataFrame([(int(k[1:]), v) for k, v in kv.items()], st.schema)
    read = lambda: {r.k: r.v for r in st.read().collect()}
    st.create_if_absent()
    # The second writer begins while the first has its id but no rows yet, and
    # the store is compacted in between.
    append, nested = KeyedStore._append, []

    def interrupted(store, some, write_id):
        if not nested:
            nested.append(write_id)
            assert st.upsert(rows(k1="second", k3="c"))
            st.compact()
        append(store, some, write_id)

    monkeypatch.setattr(KeyedStore, "_append", interrupted)
    assert st.upsert(rows(k1="first", k2="b"))
    assert len({i for i in st._write_ids()}) == 3
    # The greater id wins where both hold a key.
    assert read() == {1: "second", 2: "b", 3: "c"}
    assert st.compact() and read() == {1: "second", 2: "b", 3: "c"}
    assert st.upsert(rows(k1="third")) and read() == {1: "third", 2: "b", 3: "c"}


def test_simultaneous_writers_never_share_an_id(spark, scratch_dir):
    from concurrent.futures import ThreadPoolExecutor
    st = KeyedStore(spark, scratch_dir, T.StructType().add("k", T.IntegerType()), ["k"]).create_if_absent()
    with ThreadPoolExecutor(4) as pool:
        assert all(pool.map(lambda k: st.upsert(spark.createDataFrame([(k,)], st.schema)), range(8)))
    assert sorted(r.k for r in st.read().collect()) == list(range(8))


def test_writes_in_any_order_give_one_table_where_data_decides(spark, scratch_dir):
    schema = T.StructType().add("k", T.IntegerType()).add("at", T.IntegerType())
    tables = []
    for order in ([3, 1, 2], [1, 2, 3]):
        st = KeyedStore(spark, f"{scratch_dir}/{order[0]}", schema, ["k"], ["at"], newest_write_wins=False)
        for at in order:
            st.upsert(spark.createDataFrame([(k, at) for k in range(at, 5)], schema))
            if at == 1:
                st.compact()
        tables.append(sorted(map(tuple, st.read().collect())))
    assert tables[0] == tables[1] == [(1, 1), (2, 2), (3, 3), (4, 3)]


def test_incremental_ingest_takes_each_file_once(spark, scratch_dir):
    from moodwire.plans.training import ingest_new_training_files
    # Made-up training lines for the test; two folders hold a file of the same name.
    line = lambda n: f'"4","{n}","d","q","u","text {n}"'
    lines = spark.createDataFrame([(10 * f + n, name, n, line(10 * f + n)) for f, name in enumerate(
        ["p1/part.csv", "p2/part.csv", "p3/a.csv"]) for n in range(1, 6)], "line_id long, file string, line_no long, line string")
    ids = lambda df: sorted(r.line_id for r in df.collect())
    first = ingest_new_training_files(spark, lines.where("file = 'p1/part.csv'"), scratch_dir)
    assert ids(first) == [1, 2, 3, 4, 5]
    # What a run leaves that stopped before it wrote the manifest.
    spark.createDataFrame([(11, 4, "x", False)], "line_id long, label int, text string, rejected boolean") \
         .write.partitionBy("rejected").parquet(f"{scratch_dir}/lines/run=stopped")
    for _ in range(2):
        assert ids(ingest_new_training_files(spark, lines, scratch_dir)) == sorted(r.line_id for r in lines.collect())


def test_spread_join_keeps_all_rows_of_a_hot_key(spark):
    from moodwire.operators.joins import join_spread
    rows = spark.range(4000).withColumn("k", F.when(F.col("id") % 2 == 0, 8).otherwise(F.col("id")))
    groups = rows.groupBy("k").agg(F.count("*").alias("n"))
    joined = join_spread(rows, groups, ["k"], "id")
    assert {(r.n, r.rows) for r in joined.groupBy("n").agg(F.count("*").alias("rows")).collect()} == {(2000, 2000), (1, 2000)}
    assert joined.columns == ["id", "k", "n"]


def test_spread_join_does_not_broadcast_the_repeated_table(spark):
    from moodwire.operators.joins import join_spread
    rows = spark.range(100).withColumn("k", F.col("id") % 7)
    joined = join_spread(rows, rows.groupBy("k").agg(F.count("*").alias("n")), ["k"], "id")
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_latest_per_key_picks_greatest_order(spark):
    df = spark.createDataFrame([(1, 5, 9, "x"), (1, 5, 10, "y"), (2, 1, 1, None)], "k int, a int, b int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["a", "b"], ["v"]).collect()}
    assert got == {1: "y", 2: None}


def test_json_records_round_trip_with_nulls(spark, scratch_dir):
    import json
    from moodwire.plans.store import json_records, write_json_lines
    # Made-up stored results for the test, with quotes, backslashes and nulls.
    rows = [(1, 'say "hi" \\ back', "Positive"), (2, None, "Neutral"), (3, "emoji ❤️ caféあ", None)]
    df = json_records(spark.createDataFrame(rows, "tw_id long, text string, pred string"), "tw_id", "text", "pred")
    got = {r.tw_id: json.loads(r.json) for r in df.collect()}
    for tw_id, text, pred in rows:
        assert got[tw_id] == {"id": tw_id, "text": text, "pred": pred}
    path = write_json_lines(df, f"{scratch_dir}/out")
    back = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert sorted(b["id"] for b in back) == [1, 2, 3]


def test_read_csv_lines_numbers_lines_exactly(spark, scratch_dir):
    from moodwire.config import checkpoint_root
    checkpoint_root(spark)
    os.makedirs(f"{scratch_dir}/csv")
    # Made-up training files for the test; the second has CR LF line ends.
    first = ['"0","1","d","q","u","bad day"', '"4","2","d","q","u","good"'] + \
            [f'"4","{i}","d","q","u","line {i}"' for i in range(3, 5003)]
    with open(f"{scratch_dir}/csv/a.csv", "w", newline="") as fh:
        fh.write("\n".join(first) + "\n")
    with open(f"{scratch_dir}/csv/b.csv", "w", newline="") as fh:
        fh.write('"polarity","id","date","query","user","text"\r\n"0","9","d","q","u","meh"\r\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = csv.read_csv_lines(spark, f"{scratch_dir}/csv")
        got = {(os.path.basename(r.file), r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(first) + 2 and lines.select("line_id").distinct().count() == len(got)
    assert all(got[("a.csv", i + 1)] == l for i, l in enumerate(first))
    assert got[("b.csv", 2)] == '"0","9","d","q","u","meh"\r'
    valid = {r.text for r in csv.valid_examples(lines).collect()}
    assert "meh" in valid and "bad day" in valid and len(valid) == len(first) + 1
