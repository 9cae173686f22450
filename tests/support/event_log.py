"""Read, shuffle and write metrics for a block of Spark code, taken from an event log scoped to that block."""

import json
from contextlib import contextmanager


class EventLog:
    def __init__(self):
        self.events = []

    def _per_task(self, group, metric):
        return [
            event["Task Metrics"][group][metric]
            for event in self.events
            if event.get("Task Metrics")
        ]

    @property
    def rows_shuffled(self):
        return sum(self._per_task("Shuffle Write Metrics", "Shuffle Records Written"))

    @property
    def bytes_shuffled(self):
        return sum(self._per_task("Shuffle Write Metrics", "Shuffle Bytes Written"))

    @property
    def rows_written(self):
        return sum(self._per_task("Output Metrics", "Records Written"))

    @property
    def most_rows_shuffled_into_a_task(self):
        return max(self._per_task("Shuffle Read Metrics", "Total Records Read"))

    def scans_of(self, file_name):
        def count_scans(node):
            return (file_name in node["metadata"].get("Location", "")) + sum(
                map(count_scans, node["children"])
            )

        return sum(
            count_scans(event["sparkPlanInfo"])
            for event in self.events
            if event["Event"].endswith("ExecutionStart")
        )


@contextmanager
def recording(spark, folder):
    """Yield an ``EventLog`` that is populated when the ``with`` block exits."""
    folder.mkdir()
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    log = EventLog()
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield log
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "block").open() as log_file:
        log.events = list(map(json.loads, log_file))
