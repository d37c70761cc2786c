"""How late stage events land, on hand-built rows."""

from paylens.operators.quality import event_landing_lag


def test_lag_ignores_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        payments = spark.sql(
            "SELECT 'a' AS transaction_id, TIMESTAMP_NTZ'2024-03-10 01:30:00' AS timestamp")
        events = spark.sql(
            "SELECT 'a' AS transaction_id, 'STG1' AS stage_id, TIMESTAMP_NTZ'2024-03-10 03:30:30.5' AS loaded_at")
        row = event_landing_lag(payments, events).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["events"], row["within_1h"], row["within_1d"], row["later"]) == (1, 0, 1, 0)
    assert row["max_lag_seconds"] == 7230
