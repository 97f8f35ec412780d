"""Size of the shuffle files that a local session holds."""

import os
import re


def shuffled_mb(spark) -> float:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = re.findall(r"/[^,\s]*/shuffle_\d+_[^,\s/]*\.data", disk.getAllFiles().mkString(" "))
    return sum(os.path.getsize(f) for f in files if os.path.exists(f)) / 1e6
