from pyspark.sql import functions as F

from moodmap.operators import geo

# An invented register, in file order.
REGISTER = [
    (0, "ZH", "261", "Zürich"),
    (1, "VD", "5586", "Lausanne"),
    (2, "BE", "9001", "Biel/Bienne"),
    (3, "SG", "9002", "St. Gallen"),
    (4, "AG", "9003", "Buchs (AG)"),
    (5, "SG", "9004", "Buchs (SG)"),
    (6, "SG", "9005", "Au (SG)"),
    (7, "ZH", "9006", "Wrongid"),
]


def _gazetteer(spark):
    register = spark.createDataFrame(
        [(n, "h", "d", c, i, name) for n, c, i, name in REGISTER],
        "line_no long, hist_no string, district_no string, canton string, commune_id string, commune_name string")
    corrections = spark.createDataFrame([(7, "9999")], "line_no long, commune_id string")
    aliases = spark.createDataFrame([("geneva", "GE", "6621"), ("Lakezurich", "ZH", "261")],
                                    "alias string, canton string, commune_id string")
    return geo.build_gazetteer(register, corrections, aliases)


def test_normalized_names(spark):
    rows = {r.priority: (r.name, r.commune_id) for r in _gazetteer(spark).collect()}
    assert rows[0] == ("zürich", "261")
    assert rows[2] == ("biel", "9001")
    assert rows[3] == ("stgallen", "9002")
    assert rows[4] == ("buchs", "9003") and rows[5] == ("buchs", "9004")
    assert 6 not in rows                      # "au" has two characters
    assert rows[7] == ("wrongid", "9999")     # corrected number
    # Aliases rank by the alias as typed: "Lakezurich" sorts before "geneva".
    assert rows[1_000_000] == ("lakezurich", "261")
    assert rows[1_000_001] == ("geneva", "6621")


def test_name_rules(spark):
    names = ["A (x) B (y) C", "()x", "Biel/", "Saint-Ours", "L'Abbaye", "Na/Nb/Nc", "Ab 12_c"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(geo.normalize_place_name(F.col("n"))).collect()]
    assert got == ["ac", "x", "biel", "saintours", "labbaye", "na", "ab12_c"]


def test_locate_first_tag_then_first_entry(spark):
    posts = spark.createDataFrame([
        (1, ["Geneva", "Lausanne", "Vaud", "Zürich"]),
        (2, ["sunset", "ZÜRICH"]),
        (3, ["zurich"]),
        (4, ["buchs"]),
        (5, ["bienne", "au"]),
        (6, []),
        (7, None),
        (8, [None, "lausanne"]),
        (8, [None, "lausanne"]),
    ], "post_id long, tags array<string>")
    located = geo.locate_by_tags(posts, _gazetteer(spark))
    got = sorted((r.post_id, r.commune_id, r.canton) for r in located.collect())
    assert got == [(1, "6621", "GE"), (2, "261", "ZH"), (3, None, None), (4, "9003", "AG"),
                   (5, None, None), (6, None, None), (7, None, None),
                   (8, "5586", "VD"), (8, "5586", "VD")]


def test_ambiguous_names(spark):
    rows = geo.ambiguous_names(_gazetteer(spark)).collect()
    assert [(r.name, r.entries, r.places, r.winner_id, r.winner_canton) for r in rows] == [
        ("buchs", 2, 2, "9003", "AG")]


def test_lookup_is_broadcast(spark):
    posts = spark.createDataFrame([(1, ["lausanne"])], "post_id long, tags array<string>")
    plan = geo.locate_by_tags(posts, _gazetteer(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
