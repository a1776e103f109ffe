"""Air quality days, report cards and product pairs. Small rows are made up for the tests."""

from tablelens.plans import readings, sales, scores
from tablelens.sources.feeds import AIR_READINGS_SCHEMA, PRODUCT_SALES_SCHEMA


def test_reports_equal_sql(spark, sf0001, odd_dir, oracle):
    for data_dir in (sf0001, odd_dir):
        oracle(readings.city_air_quality_job(spark, data_dir), data_dir, readings.CITY_AIR_QUALITY_SQL)
        oracle(scores.student_report_job(spark, data_dir), data_dir, scores.STUDENT_REPORT_SQL)
        oracle(sales.product_affinity(spark, data_dir), data_dir, sales.PRODUCT_AFFINITY_SQL)


def test_a_bound_belongs_to_the_lower_level_and_short_days_are_left_out(spark):
    def day(start, month, hours, pm25):
        return [dict(row_no=start + h, station="s", city="c", year=2024, month=month, day=1, hour=h, pm25=pm25) for h in hours]

    rows = day(0, 1, range(20), 35) + day(100, 2, range(24), 36) + day(200, 3, range(19), 400) + day(300, 4, range(24), 251)
    rows += day(0, 1, range(20), 35)  # sent again
    rows += day(400, 3, [24, 0, 0], 400) + day(500, 13, range(24), 1) + day(600, 3, [20], None)
    df = spark.createDataFrame([], AIR_READINGS_SCHEMA)
    df = spark.createDataFrame([tuple(r.get(c) for c in df.columns) for r in rows], AIR_READINGS_SCHEMA)
    got = {r["level"]: (r["n_days"], r["share"]) for r in readings.air_quality_days(df).collect()}
    assert got == {"excellent": (1, 1 / 3), "good": (1, 1 / 3), "severe": (1, 1 / 3)}
    assert readings.air_quality_days(df.where("false")).count() == 0


def test_ties_share_a_place_and_a_student_has_one_name(spark):
    rows = [(1, "Bo", "art", 8), (1, "Al", "art", 6), (1, None, "law", 3), (2, "Cy", "art", 7), (3, None, "art", 2), (4, "Di", None, 9), (5, "Ed", "art", None), (None, "Fo", "art", 9)]
    got = scores.report_cards(spark.createDataFrame(rows, "student_id int, student_name string, course_name string, score int"))
    assert sorted(map(tuple, got.collect())) == [
        (1, "Al", "art", 2, 7.0, 8, 1, 3), (1, "Al", "law", 1, 3.0, 3, 1, 1), (2, "Cy", "art", 1, 7.0, 7, 1, 3), (3, None, "art", 1, 2.0, 2, 3, 3)
    ]


def test_copies_and_spellings_do_not_change_the_lift(spark):
    rows = [("1", "Pen", 1, "a"), ("1", "Pen", 1, "a"), ("2", " PEN", 5, "a"), ("3", "Ink", 1, "a"), ("4", "pen", 1, "b"), ("5", "Ink", -1, "b"), ("6", "Cup", 1, "c"), ("7", "Ink", 1, None)]
    df = spark.createDataFrame([(t, p, q, 1.0, c, 2024, 1) for t, p, q, c in rows], PRODUCT_SALES_SCHEMA)
    assert [tuple(r) for r in sales.affinity(df).collect()] == [("ink", "pen", 1, 1.5)]
    assert sales.affinity(df.where("false")).count() == 0
