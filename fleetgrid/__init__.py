"""fleetgrid: Spark jobs for packetized energy management of battery fleets.

Batteries ask a coordinator for permission to charge or discharge one fixed
energy packet; the coordinator answers from the current grid frequency.  This
package turns the raw message topics, replayed grid readings, hourly inertia
and exported run results of such a system into typed tables, decisions,
summaries, energy ledgers and reports, as DataFrame operators that run the same
on a laptop and on a large cluster.

Layout:
    functions/  column expressions (wire JSON checks, time parsing, rules)
    operators/  DataFrame -> DataFrame building blocks
    sources/    table readers and writers
    plans/      end-to-end jobs of (spark, data_dir) -> DataFrame
    streaming/  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
