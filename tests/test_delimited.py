from nutriprofile.sources.delimited import read_delimited, write_delimited

# Made-up delimited lines covering quoting, empty fields and separators.
CASES = [
    ("a,b,c", ",", ["a", "b", "c"]),
    ("a,,c,", ",", ["a", "", "c", ""]),
    (",a", ",", ["", "a"]),
    ('1,"x, y",2', ",", ["1", "x, y", "2"]),
    ('1,"say ""hi""",2', ",", ["1", 'say "hi"', "2"]),
    ('1,"open, to the end', ",", ["1", "open, to the end"]),
    ('rest of name",brand,5', ",", ['rest of name"', "brand", "5"]),
    ("a;b;1,5", ";", ["a", "b", "1,5"]),
    ("a\tb\t", "\t", ["a", "b", ""]),
    ("a|b||d", "|", ["a", "b", "", "d"]),
    ('"q"|"r|s"', "|", ["q", "r|s"]),
    ("x", ",", ["x"]),
]


def test_text_comes_back_unchanged(spark, tmp_path):
    # Made-up names with everything that could break a field.
    names = [" both ", "a;b", 'say "hi"', '"', "back\\slash\\", "two\nlines", "", None, "\t", "é", ";", '\\"']
    schema = "id bigint, name string, last string"
    df = spark.createDataFrame([(i, n, n) for i, n in enumerate(names)], schema)
    write_delimited(df, str(tmp_path / "t"), sep=";")
    got = read_delimited(spark, str(tmp_path / "t"), ";", schema, multi_line=True)
    assert sorted(map(tuple, got.collect())) == [(i, n, n) for i, n in enumerate(names)]
    one_line = [(i, n, n) for i, n in enumerate(names) if n != "two\nlines"]
    write_delimited(spark.createDataFrame(one_line, schema), str(tmp_path / "u"), sep=";")
    got = read_delimited(spark, str(tmp_path / "u"), ";", schema, exact=True)
    assert sorted(map(tuple, got.collect())) == one_line
