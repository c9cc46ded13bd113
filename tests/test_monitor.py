"""Stream monitoring against plain recounts, on predictions and gold lines made up for
the tests. Every job is stopped once and goes on from its checkpoint."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from topicbayes.operators.model import ClassStat, NaiveBayesModel
from topicbayes.plans.storage import run_folder
from topicbayes.streaming import monitor
from topicbayes.streaming.classify import document_stream

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
FIRST_HOUR = int(START.timestamp()) // 3600


def at(minute):
    return START + timedelta(minutes=minute)


def test_gold_lines_that_arrive_late(spark):
    rng, root = random.Random(1), run_folder(spark, "late-gold-test")
    made = [(i, rng.choice("ABC"), i // 2) for i in range(600)]
    lines = [(i, rng.choice(["A", "B,C", "a"]), i // 2, i // 2 + rng.choice([0, 5, 59, 60, 61, 90])) for i in range(0, 700, 2)]
    for part, (low, high) in enumerate([(0, 100), (100, 200), (200, 900)]):
        # Stories of one minute lie on both sides of a part's end.
        (spark.createDataFrame([(i, c, at(m)) for i, c, m in made if low <= m + i % 2 < high], monitor.PREDICTIONS)
         .write.parquet(f"{root}/in/batch_id={part}"))
        (spark.createDataFrame([(i, g, at(m), at(a)) for i, g, m, a in lines if low <= a + i // 2 % 2 < high], monitor.TIMED_GOLD)
         .coalesce(1).write.mode("append").parquet(f"{root}/gold"))
        if part:  # the first run sees two parts, the second the rest
            gold = document_stream(spark, f"{root}/gold", monitor.TIMED_GOLD, files_per_batch=1)
            monitor.late_gold_stream(spark, f"{root}/in", gold, f"{root}/out", f"{root}/checkpoint", files_per_batch=8).awaitTermination()
    label, want = {i: c for i, c, _ in made}, Counter((m // 60, "n") for _, _, m in made)
    for i, gold, m, arrived in lines:
        if arrived > m + 60:
            want[m // 60, "late"] += 1
        elif i in label:
            want[m // 60, "total"] += 1
            want[m // 60, "hit"] += label[i] in gold.split(",")
    found = monitor.hourly_accuracy(spark, f"{root}/out").collect()
    assert {r.hour - FIRST_HOUR for r in found} == {h for h, _ in want}
    for r in found:
        n, late, total, hit = (want[r.hour - FIRST_HOUR, x] for x in ("n", "late", "total", "hit"))
        assert (r.n_predicted, r.n_late, r.total, r.correct) == (n, late, total, hit)
        assert r.accuracy == (hit / total if total else None)


def test_a_shift_of_topics_raises_one_alarm(spark):
    rng, root = random.Random(2), run_folder(spark, "watch-test")
    model = NaiveBayesModel(spark.range(1), ("A", "B"), (ClassStat("A", 60, 1), ClassStat("B", 40, 1)), 1)
    hours = [h for h in range(24) if h not in (5, 6)]  # two hours without stories
    made = [(h, "A" if rng.random() < (0.6 if h < 15 else 0.85) else "B", h * 60 + i) for h in hours for i in range(50)]
    for part, (low, high) in enumerate([(0, 9), (9, 16), (16, 24)]):
        rows = [(i, c, at(m)) for i, (h, c, m) in enumerate(made) if low <= h < high]
        spark.createDataFrame(rows, monitor.PREDICTIONS).repartition(3).write.parquet(f"{root}/in/batch_id={part}")
        if part == 2:
            monitor.heartbeat(spark, f"{root}/in", at(60 * 30))
        monitor.topic_watch_stream(model, f"{root}/in", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    want = []
    for label, share in (("A", 0.6), ("B", 0.4)):
        rise = fall = 0.0
        for hour in hours:
            own = sum(c == label for h, c, _ in made if h == hour)
            z = (own - 50 * share) / math.sqrt(50 * share * (1 - share))
            rise, fall = max(0, rise + z - 0.5), max(0, fall - z - 0.5)
            near = [c == label for h, c, _ in made if hour - 6 < h <= hour]
            want.append((hour + FIRST_HOUR, label, 50, own, sum(near) / len(near), rise, fall, max(rise, fall) > 5))
            if want[-1][-1]:
                rise = fall = 0.0
    found = sorted(map(tuple, monitor.watched_topics(spark, f"{root}/out").collect()))
    assert [f[:4] + f[7:] for f in found] == [w[:4] + w[7:] for w in sorted(want)]
    assert all(math.isclose(x, y, abs_tol=1e-9) for f, w in zip(found, sorted(want)) for x, y in zip(f[4:7], w[4:7]))
    first = min(w[0] for w in want if w[-1]) - FIRST_HOUR
    assert 15 <= first <= 18
