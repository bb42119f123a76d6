"""Streams over files that arrive in waves with restarts, and file round trips."""

from __future__ import annotations

import hashlib
import os

from loomkit.plans import cells, files, text
from loomkit.sinks import latest_generation
from loomkit.sources import read_text_files, read_whole_files
from loomkit.streaming import (
    CELL_SCHEMA,
    LINE_SCHEMA,
    WORD_COUNT_FOLD,
    cell_upsert_stream,
    current_cell_log,
    current_table,
    file_stream,
    current_sessions,
    membership_stream,
    HEARTBEAT_SCHEMA,
    word_count_stream,
)
from tests.conftest import lines_df


def _run_waves(spark, waves, schema, start, landing, out_dir, checkpoint, per_trigger=1):
    for wave in waves:
        wave.coalesce(2).write.mode("append").parquet(landing)
        q = start(file_stream(spark, landing, schema, max_files_per_trigger=per_trigger), out_dir, checkpoint)
        q.awaitTermination(300)
        q.stop()
        assert q.exception() is None


def test_word_count_stream_equals_batch_across_restarts(spark, tmp_dir):
    rows = [("d/a", "x y  x"), ("d/a", ""), ("d/b", "y\tz"), ("d/b", " \t"), ("d/c", "x"), ("d/c", "Word word WORD")]
    lines = lines_df(spark, rows)
    waves = [lines.where("line_no <= 2"), lines.where("line_no between 3 and 4"), lines.where("line_no > 4")]
    want = sorted(tuple(r) for r in text.word_count(lines).collect())
    for every in (1, 2, 10):  # compaction after each batch, after some, and not at all
        base = f"{tmp_dir}/c{every}"

        def start(stream, out_dir, checkpoint, every=every):
            return word_count_stream(stream, out_dir, checkpoint, compact_every=every)

        _run_waves(spark, waves, LINE_SCHEMA, start, f"{base}/in", f"{base}/out", f"{base}/ck")
        got = sorted(tuple(r) for r in current_table(spark, f"{base}/out", WORD_COUNT_FOLD).collect())
        assert got == want, every


def test_cell_upsert_stream_ignores_replays(spark, tmp_dir):
    base = f"{tmp_dir}/base"
    spark.createDataFrame([("r", "f", "q", 1, 1, "put", "a")], CELL_SCHEMA).write.parquet(base)
    u1 = spark.createDataFrame([("r", "f", "q", 1, 5, "put", "b"), ("r", "f", "q", 2, 6, "put", "c")], CELL_SCHEMA)
    u2 = spark.createDataFrame([("r", "f", "q", 2, 6, "put", "c")], CELL_SCHEMA)  # a replayed copy

    def start(stream, out_dir, checkpoint):
        return cell_upsert_stream(stream, base, out_dir, checkpoint)

    _run_waves(spark, [u1, u2], CELL_SCHEMA, start, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck")
    log = current_cell_log(spark, f"{tmp_dir}/out", base)
    assert sorted(r["seq"] for r in log.collect()) == [5, 6]
    want = cells.upsert(spark.read.parquet(base), u1.unionByName(u2))
    assert sorted(tuple(r) for r in log.collect()) == sorted(tuple(r) for r in want.collect())


def test_membership_stream_counts_late_beats(spark, tmp_dir):
    from datetime import datetime, timedelta

    t0 = datetime(2026, 3, 2)
    early = spark.createDataFrame([("m", "h", t0), ("m", "h", t0 + timedelta(seconds=10))], HEARTBEAT_SCHEMA)
    late = spark.createDataFrame([("m", "h", t0 + timedelta(seconds=5)), ("m", "h", t0)], HEARTBEAT_SCHEMA)
    _run_waves(spark, [early, late], HEARTBEAT_SCHEMA, membership_stream, f"{tmp_dir}/in", f"{tmp_dir}/out",
               f"{tmp_dir}/ck")
    got = [(r["start_ts"], r["end_ts"], r["beats"]) for r in current_sessions(spark, f"{tmp_dir}/out").collect()]
    assert got == [(t0, t0 + timedelta(seconds=16), 3)]


def test_watermarked_sessions_close_and_drop_too_late_beats(spark, tmp_dir):
    from datetime import datetime, timedelta

    from loomkit.streaming import appended_table, membership_sessions_watermarked

    t0 = datetime(2026, 3, 2)
    first = spark.createDataFrame([("m", "h", t0), ("m", "h", t0 + timedelta(seconds=6)),
                                   ("m", "h", t0 + timedelta(seconds=6)), ("m", "h", t0 + timedelta(seconds=13))],
                                  HEARTBEAT_SCHEMA)
    # A later beat of another member moves the watermark past m's sessions; then one far too late beat.
    second = spark.createDataFrame([("n", "h", t0 + timedelta(hours=3))], HEARTBEAT_SCHEMA)
    third = spark.createDataFrame([("m", "h", t0 + timedelta(seconds=30))], HEARTBEAT_SCHEMA)
    _run_waves(spark, [first, second, third], HEARTBEAT_SCHEMA, membership_sessions_watermarked,
               f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck")
    got = sorted((r["member"], r["start_ts"], r["end_ts"], r["beats"]) for r in appended_table(spark, f"{tmp_dir}/out").collect())
    assert got == [("m", t0, t0 + timedelta(seconds=12), 2), ("m", t0 + timedelta(seconds=13), t0 + timedelta(seconds=19), 1)]


def test_text_files_and_whole_files_round_trip(spark, tmp_dir):
    root = f"{tmp_dir}/files"
    os.makedirs(f"{root}/sub")
    payloads = {"a+b 1%.txt": b"one\r\ntwo\rthree\nfour", "sub/empty.txt": b"", "sub/bin.dat": bytes(range(256)) * 9}
    for name, data in payloads.items():
        with open(f"{root}/{name}", "wb") as f:
            f.write(data)
    lines = read_text_files(spark, f"{root}/a+b 1%.txt".replace("/a+b 1%.txt", ""), line_numbers=True)
    first = sorted((r["line_no"], r["line"]) for r in lines.where("file_path = 'a+b 1%.txt'").collect())
    assert first == [(1, "one"), (2, "two"), (3, "three"), (4, "four")]
    whole = read_whole_files(spark, root)
    got = {r["file_path"]: bytes(r["content"]) for r in whole.collect()}
    assert payloads == got  # empty files are kept
    packed = files.pack(whole.select("file_path", "content"), f"{tmp_dir}/packed")
    back = {r["file_name"]: bytes(r["content"]) for r in files.unpack(spark, packed).collect()}
    assert back == {os.path.basename(k): v for k, v in got.items()}
    listing = files.packed_listing(files.unpack(spark, packed)).orderBy("seq_no").collect()
    assert [r["file_name"] for r in listing] == sorted(back)
    assert all(r["md5"] == hashlib.md5(back[r["file_name"]]).hexdigest() for r in listing)


def test_empty_files_are_found_without_asking_for_each_file(spark, tmp_dir, monkeypatch):
    from py4j.java_gateway import GatewayClient

    calls, send = [], GatewayClient.send_command
    monkeypatch.setattr(GatewayClient, "send_command", lambda self, *a, **k: calls.append(1) or send(self, *a, **k))
    used = []
    for n in (10, 210):
        os.makedirs(f"{tmp_dir}/{n}")
        for i in range(n):
            with open(f"{tmp_dir}/{n}/{i}", "w") as f:
                f.write("" if i % 5 == 0 else "x")
        calls.clear()
        whole = read_whole_files(spark, f"{tmp_dir}/{n}")
        used.append(len(calls))
        assert whole.where("length = 0").count() == n // 5
    assert used[1] - used[0] < 3 * 200  # a name each, and no more


def test_slices_are_written_and_stop_at_end_of_file(spark, tmp_dir):
    df = spark.createDataFrame([("x/nine.bin", bytes(range(9))), ("y/empty.bin", b"")], "file_path string, content binary")
    sliced = files.slices(df, 2, 100)
    gen = files.write_slices(sliced, f"{tmp_dir}/slices")
    with open(f"{gen}/x/nine.bin", "rb") as f:
        assert f.read() == bytes(range(2, 9))
    assert os.path.getsize(f"{gen}/y/empty.bin") == 0
    assert latest_generation(spark, f"{tmp_dir}/slices").endswith(os.path.basename(gen))


def test_line_numbers_survive_files_split_into_many_blocks(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/big")
    with open(f"{tmp_dir}/big/one.txt", "w") as f:
        f.write("\n".join(f"line {i:05d}" for i in range(1, 3001)))
    with open(f"{tmp_dir}/big/two.txt", "w") as f:
        f.write("a\nb\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # about 10 splits for the big file
    try:
        rows = read_text_files(spark, f"{tmp_dir}/big").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    one = sorted((r["line_no"], r["line"]) for r in rows if r["file_path"] == "one.txt")
    assert one == [(i, f"line {i:05d}") for i in range(1, 3001)]
    assert sorted((r["line_no"], r["line"]) for r in rows if r["file_path"] == "two.txt") == [(1, "a"), (2, "b")]


def test_reduce_join_from_a_mixed_text_folder_to_text_lines(spark, tmp_dir):
    from loomkit.plans import orders
    from loomkit.sources import read_delimited

    root = f"{tmp_dir}/mixed"
    os.makedirs(f"{root}/a")
    os.makedirs(f"{root}/b")
    # Made-up orders and products, with CRLF line ends as Windows tools write them.
    with open(f"{root}/a/order.txt", "w", newline="") as f:
        f.write("1001\t01\t2.5\r\n1002\t02\t3\r\n1003\t1\t4\r\n")
    with open(f"{root}/b/pd.txt", "w", newline="") as f:
        f.write("01\tapple\r\n\r\n02\tpear \r\n01\tgreen apple\r\n")
    facts, dim = orders.split_mixed_folder(read_text_files(spark, root))
    enriched = orders.enrich(facts, dim, broadcast="never")
    gen = orders.write_enriched(enriched, f"{tmp_dir}/out")
    lines = sorted(r["value"] for r in spark.read.text(gen).collect())
    assert lines == ["1001\tgreen apple\t2.5", "1002\tpear \t3", "1003\tnull\t4"]
    typed = read_delimited(spark, f"{root}/a", {"order_id": (1, "string"), "amount": (-1, "double")})
    assert sorted((r["order_id"], r["amount"]) for r in typed.collect()) == [("1001", 2.5), ("1002", 3.0), ("1003", 4.0)]
