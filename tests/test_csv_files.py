from collections import Counter

from paygrid.plans.jobs import load_csv_folder


def test_folder_of_extract_files(spark, tmp_path):
    # made-up extract files: every kind of valid and invalid line
    files = tmp_path / "files"
    files.mkdir()
    subs = ["\ufeffsplus_id,ProductCategoryEnd,impressions,total_revenue\r", 'SP1,"Digital, trial",12,n/a\r', "", "\r", 'SP2,"", 5 ,"7"', ",Print,,3", ",Print,,3",
            "splus_id,ProductCategoryEnd,impressions,total_revenue", "SP3,Print,1", "SP4,Print,1,2,3", "SP5,NA,abc,4", "SP6,Print,1,9223372036854775808", "\ufeffSP7,a\rb,1,-2"]
    activity = ["rc_cookie,activity,total_revenue", "c1,Low,5", "c2,High,1e3", "c3,Very high", "c4,n/a,9"]
    (files / "subs_extract_01.csv").write_bytes("".join(f"{line}\n" for line in subs).encode())
    (files / "activity_extract_02.csv").write_bytes("\n".join(activity).encode())
    (files / "subs_extract_03.csv").write_bytes(b"")
    (files / "notes.txt").write_text("c1,Low,5\n")
    rows = load_csv_folder(spark, str(files), f"{tmp_path}/out")
    assert rows.columns == ["file_name", "user_id", "segment", "impressions", "total_revenue"]
    s, a = "subs_extract_01.csv", "activity_extract_02.csv"
    assert Counter(map(tuple, rows.collect())) == Counter([
        (s, "SP1", "Digital, trial", 12, None), (s, "SP2", None, 5, 7), (s, None, "Print", None, 3), (s, None, "Print", None, 3), (s, "\ufeffSP7", "a\rb", 1, -2),
        (a, "c1", "Low", None, 5), (a, "c4", None, None, 9)])
    invalid = spark.read.parquet(f"{tmp_path}/out/invalid_lines").collect()
    assert Counter((r.file_name, r.line[:3], r.reason) for r in invalid) == Counter([
        (s, "SP3", "field_count"), (s, "SP4", "field_count"), (s, "SP5", "bad_number"), (s, "SP6", "bad_number"), (a, "c2,", "bad_number"), (a, "c3,", "field_count")])
