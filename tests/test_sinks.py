"""Text exports: layout, quoting and round trips."""

from pyspark.sql import functions as F

from rows import history, history_row
from snaphist.sources.archive import conform_types, import_archive, read_legacy_csv
from snaphist.sources.sinks import latest_version, read_history_export, write_history_csv, write_locations, write_open_counts, write_timeline


def test_history_csv_round_trip(spark, scratch):
    h = history(spark, [
        history_row(1, "2024-03-01 10:00:00", "2024-03-01 08:00:00", None, -17.1, -66.2, 'a "quoted", status', "río alto - peña baja"),
        history_row(1, "2024-03-01 10:00:00", None, "2024-03-02 10:00:00", None, -66.2, "x\nline", ""),
    ])
    path, lines = write_history_csv(h, f"{scratch}/export")
    assert latest_version(spark, f"{scratch}/export") == path
    text = sorted(r["line"] for r in lines.collect())
    assert text[0].startswith('2024-03-01 10:00:00,,2024-03-02 10:00:00,,-66.20000,"x\nline"')
    assert '"a ""quoted"", status"' in text[1]
    raw = spark.read.text(path).collect()
    assert raw[0]["value"].startswith("fecha_consulta,fecha_reporte,fecha_fin,latitud,longitud,estado,sección")
    back = read_history_export(spark, path)
    renamed = back.select(
        F.col("feed_id").cast("bigint"), F.col("fecha_consulta").alias("observed_at"), F.col("fecha_reporte").alias("started_at"),
        F.col("fecha_fin").alias("ended_at"), F.col("latitud").alias("latitude"), F.col("longitud").alias("longitude"),
        F.col("estado").alias("status"), F.col("sección").alias("section"), F.col("evento").alias("event"),
        F.col("clima").alias("weather"), F.col("horario_de_corte").alias("closure_hours"),
        F.col("tipo_de_carretera").alias("road_type"), F.col("alternativa_de_circulación_o_desvios").alias("detour"),
        F.col("restricción_vehicular").alias("vehicle_restriction"), F.col("sector"),
        F.col("trabajos_de_conservación_vial").alias("maintenance_work"),
    )
    typed = conform_types(renamed.fillna("")).drop("parsed")
    assert typed.exceptAll(h).count() == 0 and h.exceptAll(typed.select(*h.columns)).count() == 0


def test_every_part_file_has_the_header(spark, scratch):
    rows = [history_row(1, "2024-03-01 10:00:00", f"2024-03-01 08:00:{i:02}", None, -17.1, -66.2, 'a "b",\nc', "s") for i in range(40)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        path, _ = write_history_csv(history(spark, rows), f"{scratch}/export")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert spark.read.text(path).select(F.input_file_name()).distinct().count() >= 4
    back = read_history_export(spark, path)
    assert sorted(r["fecha_reporte"] for r in back.collect()) == [f"2024-03-01 08:00:{i:02}" for i in range(40)]
    assert {r["estado"] for r in back.collect()} == {'a "b",\nc'}


def test_json_exports_hold_real_fields(spark, scratch):
    timeline = spark.createDataFrame([(1, "2024-03-01T00:00:00-04:00", [2, 5]), (1, "2024-03-01T06:00:00-04:00", [])], "feed_id long, time string, open array<int>")
    rows = spark.read.json(write_timeline(timeline, f"{scratch}/timeline")[0]).orderBy("time").collect()
    assert [r["open"] for r in rows] == [[2, 5], []]
    counts = spark.createDataFrame([(1, "a", 2), (1, "b", 7)], "feed_id long, class string, n long")
    text = spark.read.text(write_open_counts(counts, f"{scratch}/counts")[0]).first()["value"]
    assert text == '{"feed_id":1,"open":{"b":7,"a":2}}'


def test_locations_are_plain_decimals(spark, scratch):
    locs = spark.createDataFrame([(1, 1, 0.0005, -66.2), (1, 2, None, -17.0)], "feed_id long, id int, latitude double, longitude double")
    lines = write_locations(locs, f"{scratch}/locations")[1].orderBy("id").collect()
    assert [r["line"] for r in lines] == ["1,1,0.0005,-66.2", "1,2,,-17.0"]


def test_exported_history_can_be_imported_again(spark, scratch):
    h = history(spark, [
        history_row(1, "2024-03-01 10:00:00", "2024-03-01 08:00:00", None, -17.1, -66.2, 'a "quoted", status', "s"),
        history_row(2, "2024-03-01 10:00:00", "2024-03-01 08:00:00", "2024-03-02 10:00:00", None, -66.2, "x\nline", ""),
    ])
    path, _ = write_history_csv(h, f"{scratch}/export")
    back = import_archive(read_legacy_csv(spark, path))
    assert back.exceptAll(h).count() == 0 and h.exceptAll(back).count() == 0
    assert {r["feed_id"] for r in read_legacy_csv(spark, path, feed_id=7).collect()} == {7}


def test_daily_counts_are_plain_lines_under_a_header(spark, scratch):
    """The counts are made up."""
    from snaphist.sources.sinks import write_daily_counts

    daily = spark.sql("select 2L feed_id, date'2024-01-02' fecha, 0L a, 12L b union all select 1L, date'2024-01-03', 3L, 4L union all select 1L, date'2024-01-02', 1L, 2L")
    path, _ = write_daily_counts(daily, scratch, ["a", "b"])
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines[0] == "feed_id,fecha,a,b"
    assert [x for x in lines if x != lines[0]] == ["1,2024-01-02,1,2", "1,2024-01-03,3,4", "2,2024-01-02,0,12"]
