"""Spool live task-end events to event log files in the shared directory, without waiting for a complete log.

PySpark has no listener API, and a Python listener would need a Py4J callback server. Instead, listeners created
with the JDK's ``EventHandler`` queue the events inside the JVM. Task events are never transferred to Python,
which only tells the JVM to flush the queued events to files. Spark then reads them like any other event log.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from loadtally.sources.workspace import make_unique_path, write_lines

_OWNER_PROPERTY = "loadtally.taskFeed"


class TaskFeedError(RuntimeError):
    """Raised when task events are lost, so totals computed from the feed would be too low."""


class TaskFeed:
    """A context manager that collects task-end events for jobs started inside `watching`."""

    def __init__(self, spark: SparkSession):
        self.spark, self.finished = spark, False
        self._folder = make_unique_path(spark, "task-feed")
        self._owner = uuid.uuid4().hex
        self._end_mark = uuid.uuid4().hex

        self._context = spark.sparkContext._jsc.sc()
        java = spark._jvm.java
        self._jobs = java.util.concurrent.LinkedBlockingQueue()
        self._tasks = java.util.concurrent.LinkedBlockingQueue()
        self._stages = java.util.HashSet()
        listener_interface = "org.apache.spark.scheduler.SparkListenerInterface"
        self._listeners = [
            self._forwarder(listener_interface, "onJobStart", self._jobs, "add"),
            self._forwarder(listener_interface, "onTaskEnd", self._tasks, "add"),
        ]
        protocol = getattr(
            getattr(spark._jvm, "org.apache.spark.util.JsonProtocol$"), "MODULE$"
        )
        self._to_json = self._forwarder(
            "java.util.function.Function", "apply", protocol, "sparkEventToJsonString"
        )
        self._is_watched = self._forwarder(
            "java.util.function.Predicate", "test", self._stages, "contains", "stageId"
        )

    def __enter__(self) -> "TaskFeed":
        self._dropped_before = self._dropped_events()
        for listener in self._listeners:
            self._context.addSparkListener(listener)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Mark the feed as finished and unregister its listeners."""
        self.finished = True
        for listener in self._listeners:
            self._context.removeSparkListener(listener)

    def watching(self) -> AbstractContextManager[None]:
        """Tag the jobs that this thread starts in the block so the feed tracks them."""
        return self._owned_by(self._owner)

    def end(self) -> None:
        """Run a sentinel job to end the feed. Delivery is asynchronous but ordered, so earlier events arrive first."""
        try:
            with self._owned_by(self._end_mark):
                self.spark.range(0, 1, 1, 1).collect()
        except BaseException:
            self.finished = True
            raise

    def spool(self) -> str | None:
        """Flush the tracked jobs' queued task-end events to a new file. Return its path, or None if there were none."""
        # Drain tasks first, so the job-start event for every drained task has already been queued.
        task_events = self.spark._jvm.java.util.ArrayList()
        self._tasks.drainTo(task_events)
        sentinel_seen = False
        while not sentinel_seen and (job := self._jobs.poll()) is not None:
            owner = job.properties() and job.properties().getProperty(_OWNER_PROPERTY)
            sentinel_seen = owner == self._end_mark
            if owner == self._owner:
                for stage_id in job.stageIds().mkString(" ").split():
                    self._stages.add(int(stage_id))
        if sentinel_seen:
            self._tasks.drainTo(task_events)
        if self._context.isStopped() or self._dropped_events() > self._dropped_before:
            raise TaskFeedError(
                "Spark stopped or dropped events; see spark.scheduler.listenerbus.eventqueue.capacity"
            )

        lines = (
            task_events.stream().filter(self._is_watched).map(self._to_json).toList()
        )
        path = None
        if not lines.isEmpty():
            path = f"{self._folder}/events_{uuid.uuid4().hex}"
            write_lines(self.spark, path, lines)
        self.finished |= sentinel_seen
        return path

    @contextmanager
    def _owned_by(self, owner: str) -> Iterator[None]:
        sc = self.spark.sparkContext
        previous_owner = sc.getLocalProperty(_OWNER_PROPERTY)
        sc.setLocalProperty(_OWNER_PROPERTY, owner)
        try:
            yield
        finally:
            sc.setLocalProperty(_OWNER_PROPERTY, previous_owner)

    def _forwarder(
        self,
        interface: str,
        method: str,
        target: JavaObject,
        action: str,
        field: str = "",
    ) -> JavaObject:
        """Create a Java proxy whose ``method`` calls ``target.action`` with its argument or that value's ``field``."""
        java = self.spark._jvm.java
        return java.beans.EventHandler.create(
            java.lang.Class.forName(interface), target, action, field, method
        )

    def _dropped_events(self) -> int:
        metrics = self._context.listenerBus().metrics().metricRegistry()
        return metrics.counter("queue.shared.numDroppedEvents").getCount()
