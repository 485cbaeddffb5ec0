"""Lists kept from the stream, the refresh log, and the shop's text files."""

import datetime as dt

from recsmith.plans import shop_files

NEAR = "item_id string, similar_item_id string, common_words long, rank int"


def test_text_files_keep_quotes_and_tell_null_from_empty(spark, tmp_path):
    # invented lines: stray quotes in the log, escaped ones in the catalogue
    (tmp_path / "log.txt").write_text('i1\x01u"1\x01click\x012026/3/5\x010:08\n\x01\x01\x01\x01\n "i2" \x01\x01"\x01\x01\ni1\x01u"1\x01click\x012026/3/5\x010:08\n')
    row = r'"i1","a \"b\" \\, c","",,"s1"' + "\n"
    (tmp_path / "products.csv").write_text(row + row + r'" \"i2\" ",,"x\\",,' + "\n")
    got = shop_files.load_shop_files(spark, str(tmp_path / "log.txt"), str(tmp_path / "products.csv"))
    first = ("i1", 'u"1', "click", "2026/3/5", "0:08", 'a "b" \\, c', "")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([first, first, (None,) * 7, (' "i2" ', None, '"', None, None, None, "x\\")], key=str)
