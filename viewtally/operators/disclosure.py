"""Traffic figures that can be handed to outsiders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions import event_day
from viewtally.sinks.checkpoint import materialize

#: The codes by which a day's views on a device are broken down, finest first.
GRAINS = [["os", "browser", "loc"], ["os", "browser"], ["os"], []]


def disclosure_safe_traffic(pv: DataFrame, least: int = 10) -> DataFrame:
    """Views and visitors as finely broken down as possible, with at least ``least`` visitors in every group.

    Views in groups that are too small are put together at the next coarser grain; what is still too
    small per day and device is withheld.  Each view counts once at most.
    """
    left = pv.filter(F.col("guid") != 0).groupBy(event_day(F.col("time")).alias("time"), "device", *GRAINS[0], "guid").agg(F.count(F.lit(1)).alias("n"))
    found = []
    for grain, codes in enumerate(GRAINS, 1):
        keys = ["time", "device", *codes]
        visitors = left.groupBy(*keys, "guid").agg(F.sum("n").alias("n"))
        groups = visitors.groupBy(*keys).agg(F.count(F.lit(1)).alias("user"), F.sum("n").alias("view")).filter(F.col("user") >= least)
        groups = materialize(groups)
        ids = [(F.col(c) if c in codes else F.lit(None).cast("int")).alias(f"{c}_id") for c in GRAINS[0]]
        found.append(groups.select("time", "device", F.lit(grain).alias("grain"), *ids, "user", "view"))
        if codes:
            shown = groups.select(*[F.col(k).alias(f"shown_{k}") for k in keys])
            same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(shown[f"shown_{k}"]) for k in keys])
            left = materialize(left.join(shown, same, "left_anti"))
    return reduce(DataFrame.union, found)


# Reference SQL (DuckDB) over ``page_views``.
DISCLOSURE_SAFE_TRAFFIC_SQL = """
WITH r AS (SELECT split_part(time, ' ', 1) AS time, device, os, browser, loc, guid FROM page_views WHERE guid <> 0),
g1 AS (SELECT time, device, os, browser, loc, count(DISTINCT guid) AS u, count(*) AS n FROM r GROUP BY ALL HAVING u >= 10),
r2 AS (SELECT * FROM r ANTI JOIN g1 USING (time, device, os, browser, loc)),
g2 AS (SELECT time, device, os, browser, count(DISTINCT guid) AS u, count(*) AS n FROM r2 GROUP BY ALL HAVING u >= 10),
r3 AS (SELECT * FROM r2 ANTI JOIN g2 USING (time, device, os, browser)),
g3 AS (SELECT time, device, os, count(DISTINCT guid) AS u, count(*) AS n FROM r3 GROUP BY ALL HAVING u >= 10),
r4 AS (SELECT * FROM r3 ANTI JOIN g3 USING (time, device, os)),
g4 AS (SELECT time, device, count(DISTINCT guid) AS u, count(*) AS n FROM r4 GROUP BY ALL HAVING u >= 10)
SELECT time, device, 1 AS grain, os AS os_id, browser AS browser_id, loc AS loc_id, u AS "user", n AS "view" FROM g1
UNION ALL SELECT time, device, 2, os, browser, NULL, u, n FROM g2
UNION ALL SELECT time, device, 3, os, NULL, NULL, u, n FROM g3
UNION ALL SELECT time, device, 4, NULL, NULL, NULL, u, n FROM g4
"""
