import os

from conftest import EIGHT_TRIPS
from test_trip_files import HEADER, csv_line, write_file
from tripnet.__main__ import main


def test_degree_report_from_the_command_line(spark, scratch, capsys):
    folder = os.path.join(scratch, "trips")
    write_file(folder, "a.csv", [HEADER] + [csv_line(r) for r in EIGHT_TRIPS])
    assert main(["degrees", folder]) == 0
    out = capsys.readouterr().out.splitlines()
    assert out[0] == "n_rows=8, n_station_records=6, n_vertices=5, n_edges=7"
    assert "Alder,37.1,-122.1 has 3 in degrees." in out


def test_pagerank_report_from_the_command_line(spark, scratch, capsys):
    folder = os.path.join(scratch, "trips")
    write_file(folder, "a.csv", [HEADER] + [csv_line(r) for r in EIGHT_TRIPS])
    assert main(["pagerank", folder, os.path.join(scratch, "export")]) == 0
    out = capsys.readouterr().out.splitlines()
    assert out[:2] == ["Processing 8 datapoints", "Alder,37.1,-122.1 has a pagerank of 80"]


def test_graph_size_and_bikes_from_the_command_line(spark, scratch, capsys):
    folder = os.path.join(scratch, "trips")
    write_file(folder, "a.csv", [HEADER] + [csv_line(r) for r in EIGHT_TRIPS])
    assert main(["graph-size", folder]) == 0
    assert capsys.readouterr().out.strip() == "n_rows=8, n_station_records=6, n_vertices=5, n_edges=7"
    assert main(["graph-size", folder, "--sample", "1.0"]) == 0
    assert capsys.readouterr().out.strip().startswith("n_sampled_rows=8, ")
    assert main(["bikes", folder]) == 0
    out = capsys.readouterr().out.splitlines()
    assert out[:2] == ["Fleet size: 4", "  1 10 3"]
