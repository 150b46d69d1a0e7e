"""Measure shuffle and I/O row counts using Spark task metrics."""

from collections import Counter
from contextlib import contextmanager


def _list_stages(spark):
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    empty_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    return (
        sc._jsc.sc().statusStore().stageList(None, False, False, empty_quantiles, None)
    )


@contextmanager
def traffic(spark, reads=False):
    """Yield a counter of ``shuffled_rows`` and ``written_rows`` for the ``with`` block, populated on exit.

    If ``reads`` is true, also count ``read_rows``.
    """
    spark.range(1).collect()
    counts = Counter()
    baseline_stage_id = _list_stages(spark).head().stageId()
    yield counts
    stages_newest_first = _list_stages(spark).iterator()
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        counts.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            written_rows=stage.outputRecords(),
        )
        if reads:
            counts.update(read_rows=stage.inputRecords())
