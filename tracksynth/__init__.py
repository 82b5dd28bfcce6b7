"""tracksynth: labelled synthetic rail-passenger trips, built as Spark DataFrame jobs.

The library turns a stop-level timetable into single-train and two-train
passenger trips, packs them into ordered station/time trajectories and
derives noisy variants of them. Every operator is a function from
DataFrame(s) to a DataFrame; nothing is collected on the driver, and all
random draws are keyed hashes so that results do not depend on
partitioning, retries or execution order.
"""

__all__ = ["schemas"]
