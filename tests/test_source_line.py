"""The optional header line of source addresses, as rows and as text."""

from fleetreport.operators.catalogue import header_lines, header_texts, load_parameters


def test_source_address_line(spark):
    # A made-up catalogue, not in column order, with a name that needs quotes.
    catalogue = spark.createDataFrame(
        [(2, "190", "Speed, engine", "rpm", 3), (1, "110", "Coolant", "°C", 0)], "position int, spn string, name string, unit string, source_addr int"
    )
    wanted = [
        'Parameter Name,DLA Timestamp,Horse_Power,Coolant,"Speed, engine",',
        "SPN,,,110,190,",
        "Units,,,°C,rpm,",
        "Source Address,,,0,3,",
    ]
    assert header_texts(load_parameters(catalogue), source_line=True) == wanted
    assert [tuple(r) for r in header_lines(catalogue, source_line=True).orderBy("line_no").collect()] == list(enumerate(wanted, 12))
    assert header_texts(load_parameters(catalogue)) == wanted[:3]
