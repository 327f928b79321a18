"""Release unused driver JVM memory to the operating system.

On a cluster the driver only plans queries and schedules tasks, but its footprint grows with their
number. The heap expands to hold garbage, and the C allocator retains freed off-heap memory.
A job with many steps can therefore exceed its container's memory limit while holding little data.
"""

from __future__ import annotations

from time import monotonic
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession

from pitchlake.session import is_local

# Seconds between releases per second that the last one took, which caps their share of job runtime.
_MIN_RELEASE_INTERVAL_SECONDS = 30
_NEXT_RELEASE: WeakKeyDictionary[SparkContext, float] = WeakKeyDictionary()


def release_idle_memory(spark: SparkSession) -> None:
    """Shrink the driver's heap and native memory between job steps. Calls are rate-limited.

    This also lets Spark clean up broadcasts from completed steps. It is a no-op in local mode,
    where tasks run in the same JVM and would need the memory again immediately.
    """
    sc, start_time = spark.sparkContext, monotonic()
    if is_local(spark) or start_time < _NEXT_RELEASE.get(sc, start_time):
        return
    spark._jvm.System.gc()
    trim_native_memory(spark)
    _NEXT_RELEASE[sc] = start_time + _MIN_RELEASE_INTERVAL_SECONDS * (
        monotonic() - start_time
    )


def trim_native_memory(spark: SparkSession) -> bool:
    """Run the equivalent of ``jcmd PID System.trim_native_heap``. Return False if unsupported."""
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments = jvm.java.util.ArrayList(
        [mbean_name, "systemTrimNativeHeap", None, None]
    ).toArray()
    # The JDK hides the class of ``mbean_server`` from Py4J, so use reflection on its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(mbean_server, arguments)
    except Py4JJavaError:
        return False
    return True
