from hypothesis import given, settings as hsettings, strategies as st

from ledgerline import settings
from ledgerline.functions.cleanse import cleanse_columns, cleanse_value


def test_cleansing_cases(spark):
    values = [None, "", "delivrd", "jkt", " jkt", "JKT2", "bdg", "Straße", "DELIVRD"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(cleanse_value("v", settings.STATUS_RENAMES).alias("status"),
                    cleanse_value("v", settings.PLACE_RENAMES).alias("place")).collect()
    got = [(r["status"], r["place"]) for r in out]
    assert got == [
        ("UNKNOWN", "UNKNOWN"), ("", ""), ("DELIVERED", "DELIVRD"), ("JKT", "JAKARTA"),
        (" JKT", " JKT"), ("JKT2", "JKT2"), ("BDG", "BANDUNG"), ("STRASSE", "STRASSE"),
        ("DELIVERED", "DELIVRD"),
    ]


@hsettings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["jkt", "Bdg", "delivrd", " x", "ü", "ß", ""]),
                          st.text(max_size=6)), min_size=1, max_size=30))
def test_cleansing_is_idempotent_and_keeps_rows(spark, values):
    df = spark.createDataFrame([(i, v, v, v) for i, v in enumerate(values)],
                               "id int, last_status string, pos_origin string, pos_destination string")
    once = cleanse_columns(df)
    twice = cleanse_columns(once)
    assert once.count() == len(values)
    assert sorted(once.collect()) == sorted(twice.collect())
