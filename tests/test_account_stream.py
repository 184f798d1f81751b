"""The account sync stream against a plain comparison of the snapshots, over restarts."""

import random

from campuspulse.streaming.jobs import account_sync_stream, read_sync_changes

SCHEMA = "seq int, username string, password string"


def _expected(snapshots):
    state, changes = {}, []
    for seq, accounts in enumerate(snapshots):
        for name, password in accounts.items():
            if name not in state:
                changes.append((seq, name, "new"))
            elif state[name] != password:
                changes.append((seq, name, "changed"))
            state[name] = password
    return sorted(changes)


def test_changes_over_restarts(spark, tmp_path):
    # Made-up accounts that come, go and change their passwords; some have none.
    rng = random.Random(3)
    snapshots = [
        {f"user{i}": rng.choice(["a", "b", None]) for i in range(30) if rng.random() < 0.7} for _ in range(4)
    ]
    source, out, checkpoint = (str(tmp_path / name) for name in ("snapshots", "out", "checkpoint"))
    # The first run gets one snapshot, the second two at once, the third nothing new and the last one more.
    for seqs in ([0], [1, 2], [], [3]):
        rows = [(seq, name, password) for seq in seqs for name, password in snapshots[seq].items()]
        if rows:
            spark.createDataFrame(rows + rows[:5], SCHEMA).write.mode("append").parquet(source)
        account_sync_stream(spark, source, out, checkpoint)
    assert sorted(map(tuple, read_sync_changes(spark, out).collect())) == _expected(snapshots)
