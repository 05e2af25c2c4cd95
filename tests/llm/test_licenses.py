from tabsift.llm.licenses import TEMPLATES, find_licenses


def test_notices_and_folders(spark):
    prose = "Some prose about a free version of the general public.\n" * 5
    wrapped = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n\ncode"
    rows = [("a/LICENSE", "\n\n".join(TEMPLATES["MIT"])), ("a/x.txt", prose), ("a/b/c/y.txt", prose), ("a/b/c/z.txt", None),
            ("a/b/COPYING", "released UNDER the apache licence"), ("a/d/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
            ("a/d/e/f.txt", ""), ("a/d/own.txt", prose + "Licensed under the Apache License, Version 2.0."),
            ("ab/x.txt", prose), ("top.txt", prose), (None, prose), ("g/w.py", wrapped), ("g/h.py", "x")]
    files = spark.createDataFrame([(*r, "old") for r in rows], "path string, text string, license string")
    got = {r.path: (r.license, r.license_folder) for r in find_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", None), "a/x.txt": ("MIT", "a"), "a/b/c/y.txt": ("MIT", "a"), "a/b/c/z.txt": ("MIT", "a"),
        "a/b/COPYING": ("MIT", "a"), "a/d/LICENSE.txt": ("CC-BY-NC-4.0", None), "a/d/e/f.txt": ("CC-BY-NC-4.0", "a/d"),
        "a/d/own.txt": ("Apache-2.0", None), "ab/x.txt": (None, None), "top.txt": (None, None), None: (None, None),
        "g/w.py": ("GPL-3.0-only", None), "g/h.py": (None, None)}
    assert find_licenses(files.limit(0)).collect() == []


def test_text_beside_a_notice_does_not_hide_it(spark):
    """Invented files; the many others make the words of the notices, and those beside them, rare."""
    rows = [("apache", "This small project of ours is licensed under the Apache License, Version 2.0."),
            ("mit", "Copyright 2024 Acme Widgets Incorporated, all rights reserved. Released under the MIT License. Enjoy it!"),
            ("none", "Copyright 2024 Acme Widgets Incorporated, all rights reserved.")]
    rows += [(f"other{i}", f"the story of number {i} is under way") for i in range(2000)]
    found = find_licenses(spark.createDataFrame(rows, "path string, text string")).where("license IS NOT NULL").collect()
    assert {r.path: r.license for r in found} == {"apache": "Apache-2.0", "mit": "MIT"}


def test_a_repeated_notice_is_compared_once(spark, monkeypatch):
    """Invented files with the same notice; what is written for comparison holds no more than each file's runs."""
    from tabsift.llm import licenses

    written = {}
    keep = licenses.materialize
    monkeypatch.setattr(licenses, "materialize", lambda df, name: written.setdefault(name, keep(df, name)))
    rows = [(f"f{i}", "Released under the MIT License.") for i in range(50)]
    found = find_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.license for r in found} == {"MIT"} and len(found) == 50
    assert written["runs"].select("run").distinct().count() * 50 <= written["runs"].count()


def test_text_far_from_every_notice_is_not_written(spark, monkeypatch):
    """Invented prose with the words of a notice scattered in it, next to one file that has the notice."""
    from tabsift.llm import licenses

    written = {}
    keep = licenses.materialize
    monkeypatch.setattr(licenses, "materialize", lambda df, name: written.setdefault(name, keep(df, name)))
    prose = "he was released from school number {0} under a rule which gave the town of mit{0} a license to build"
    rows = [(f"f{i}", prose.format(i)) for i in range(50)] + [("own", "Released under the MIT License.")]
    found = find_licenses(spark.createDataFrame(rows, "path string, text string")).where("license IS NOT NULL").collect()
    assert [(r.path, r.license) for r in found] == [("own", "MIT")]
    assert {r.noticed_path for r in written["runs"].collect()} == {"own"}
