"""Physical plans: the flagship shuffles rows once into the forest stage, lookups prune, filters reach scans."""
from fleetwatch.operators.readings import  decode_readings
from fleetwatch.plans.jobs import replay_source_job
from fleetwatch.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(replay_source_job(spark, small_dir))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "sensor_messages" in line]
    assert scans and all("(topic#" in s.split("DataFilters:")[1].split("Format")[0] for s in scans)


def test_decoding_shuffles_no_message_text(spark, small_dir):
    decoded = decode_readings(read_table(spark, small_dir, "sensor_messages"))
    above = _plan(decoded).split("Exchange hashpartitioning")
    # Below the exchange, the aggregate that feeds it lists all that is shuffled.
    assert len(above) == 2 and "value#" not in above[1].split("\n")[1]
