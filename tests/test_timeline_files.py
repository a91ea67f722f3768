"""Timeline files: parts in order, exact line numbers, gapless histories and chart points."""

import random
import uuid
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tagstream.operators import timeline as tl
from tagstream.session import checkpoint_root
from tagstream.sources.timeline import read_timeline, timeline_lines_from_files

LINES = "file_name string, line_no int, line string"


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_names_and_order_survive_a_round_trip(spark):
    names, start = ["tick", "Tick", " A ", "Time"], datetime(2026, 3, 2, 23, 0)
    rows = [(start + timedelta(seconds=2 * i), [i / 8, None, -0.1, float(i)]) for i in range(5000)]
    random.Random(1).shuffle(rows)
    wide = spark.createDataFrame(rows, "tick timestamp, avg_values array<double>").repartition(4)
    folder = tl.write_timeline_csv(wide, names, fresh(spark, "wide"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")  # many blocks in each file
    try:
        lines = timeline_lines_from_files(spark, folder, one_timeline=True)
        assert lines.rdd.getNumPartitions() > 1
        got = {r.line_no: r.line for r in lines.collect()}
        cells = read_timeline(lines).where("line_no = 10").orderBy("topic_pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got[1] == "Time,tick,Tick, A ,Time" and sorted(got) == list(range(1, 5002))
    for i, (tick, values) in enumerate(sorted(rows)):
        cell = ["" if v is None else v for v in values]
        first, *rest = got[i + 2].split(",")
        assert first == f"{tick:%H:%M:%S}" and [v if v == "" else float(v) for v in rest] == cell
    assert [(c.topic, c.cell) for c in cells] == [("tick", "1.0"), ("Tick", ""), (" A ", "-0.1"), ("Time", "8.0")]
    with pytest.raises(ValueError, match="comma"):
        tl.write_timeline_csv(wide, ["A, B", "x", "y", "z"], folder)


def filled_by_hand(lines):
    """Gapless history of (file_name, line_no, line) rows, one file after the other."""
    files, out = defaultdict(list), set()
    for name, no, line in sorted(lines):
        files[name].append(line)
    for name, rows in files.items():
        topics, runs = None, []
        for line in rows:
            cells = line.split(",")
            if cells[0] == "Time":
                topics = topics or cells[1:]
                runs.append([])
            elif topics is not None and line and tl_time(cells[0]) is not None:
                runs[-1].append(cells)
        for run_no, run in enumerate([r for r in runs if r], 1):
            day, previous, first, at, values = 0, None, None, {}, [None] * len(topics)
            for cells in run:
                second = tl_time(cells[0])
                day += previous is not None and second < previous
                first = second if first is None else first
                previous = second
                for i in range(len(topics)):
                    try:
                        values[i] = float(cells[i + 1])
                    except (IndexError, ValueError):
                        pass
                at[day * 86400 + second - first] = list(values)
            times = sorted(at)
            for here, following in zip(times, [*times[1:], times[-1] + 1]):
                for t in range(here, following, 2):
                    clock = (first + t) % 86400
                    hms = f"{clock // 3600:02d}:{clock % 3600 // 60:02d}:{clock % 60:02d}"
                    out |= {(name, run_no, t, hms, i + 1, topic, at[here][i]) for i, topic in enumerate(topics)}
    return out


def tl_time(cell):
    try:
        return int((datetime.strptime(cell, "%H:%M:%S") - datetime(1900, 1, 1)).total_seconds()) if len(cell) == 8 else None
    except ValueError:
        return None


def test_idle_ticks_match_brute_force(spark):
    rng, lines = random.Random(4), []
    for name in ("a.csv", "b.csv"):
        clock, rows = 86390, ["10:00:00,9,9", "Time,A,B", "Time,A,B"]
        for i in range(120):
            clock += rng.choice([0, 1, 2, 2, 2, 7, 31])
            hms = f"{clock // 3600 % 24:02d}:{clock % 3600 // 60:02d}:{clock % 60:02d}"
            rows.append(rng.choice([f"{hms},{i / 4},", f"{hms},oops,{i}", f"{hms},{i}", f"{hms},,-1,7", f"{hms}", "25:00:00,1,1", ""]))
            if rng.random() < 0.08:
                rows.append(rng.choice(["Time,A,B", "Time,C"]))
        lines += [(name, no, line) for no, line in enumerate(rows, 1)]
    lines += [("c.csv", 1, "no header"), ("d.csv", 1, "Time"), ("d.csv", 2, "10:00:00")]
    frame, want = spark.createDataFrame(lines, LINES), filled_by_hand(lines)
    for chunk_lines in (tl.DEFAULT_CHUNK_LINES, 7):  # with small chunks, runs and gaps cross their borders
        got = [tuple(r) for r in tl.fill_idle_ticks(frame, chunk_lines=chunk_lines).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    filled = tl.fill_idle_ticks(frame)
    folder = tl.write_filled_timelines(filled, fresh(spark, "filled"))
    again = timeline_lines_from_files(spark, f"{folder}/file=a.csv", one_timeline=True)
    ticks = {(r.run_no, r.elapsed_s) for r in filled.where("file_name = 'a.csv'").collect()}
    written = [r.line for r in again.orderBy("line_no").collect()]
    assert sum(line.startswith("Time,A,B") for line in written) == len({run for run, _ in ticks})
    assert len(written) == len(ticks) + len({run for run, _ in ticks}) and written[0] == "Time,A,B"


def test_chart_points_keep_the_outline(spark):
    rng, start = random.Random(5), datetime(2026, 3, 2)
    rows = [(t, start + timedelta(seconds=2 * i), rng.choice([None, -1.0, 0.5, rng.random()])) for t in "ab" for i in range(3000)]
    got = {(r.topic, r.tick): (r.pixel, r.avg_sentiment) for r in
           tl.chart_points(spark.createDataFrame(rows, "topic string, tick timestamp, avg_sentiment double"), width=50).collect()}
    groups = defaultdict(list)
    for topic, tick, v in rows:
        if v is not None:
            groups[topic, 50 * int((tick - start).total_seconds()) // 6000].append((tick, v))
    want = {}
    for (topic, pixel), points in groups.items():
        for tick, v in (points[0], points[-1], min(points, key=lambda p: (p[1], p[0])), min(points, key=lambda p: (-p[1], p[0]))):
            want[topic, tick] = (pixel, v)
    assert got == want
    none = spark.createDataFrame([], "topic string, tick timestamp, avg_sentiment double")
    assert tl.chart_points(none).collect() == []
