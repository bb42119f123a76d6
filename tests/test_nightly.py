"""All file programs from one folder of files to another, twice."""

from __future__ import annotations

import os

from loomkit.plans import nightly
from loomkit.sinks import latest_generation

# Invented files: a few good lines of every kind beside blank and broken ones.
FILES = {
    "traffic_lines/log.txt": "1\t13600000000\tip\thost\t1\t2\t200\n\n2\t13900000000\tip\thost\tx\t2\t200\n",
    "order_lines/a/order.txt": "1001\t01\t2.5\n1001\t02\t3\n\n1002\t03\t4\n",
    "product_lines/b/pd.txt": "01\tapple\n02\tpear\n",
    "friend_lines/friends.txt": "a:b,c\nd:b,c\ne:\n",
    "corpus_lines/one.txt": "to be or\nnot to be\n",
    "corpus_lines/two.txt": "be\n",
    "url_lines/urls.txt": "http://a/xupt\nhttp://b\n\n",
    "small_files/x.bin": "bytes",
    "small_files/y/empty": "",
}
REPORT = {
    ("word_count_job", 3, 4), ("inverted_index_job", 3, 4), ("traffic_report_job", 3, 1), ("traffic_ascending_job", 1, 1),
    ("traffic_descending_job", 1, 1), ("order_max_lines_job", 4, 2), ("map_join_job", 6, 3), ("reduce_join_job", 6, 3),
    ("common_friends_job", 3, 1), ("small_files_pack_job", 2, 2), ("url_routing_job", 3, 3),
}


def test_a_second_run_gives_the_same_report(spark, tmp_dir):
    for name, content in FILES.items():
        os.makedirs(os.path.dirname(f"{tmp_dir}/in/{name}"), exist_ok=True)
        with open(f"{tmp_dir}/in/{name}", "w") as f:
            f.write(content)
    for _ in range(2):
        assert {tuple(r) for r in nightly.run_all(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").collect()} == REPORT
    joined = spark.read.text(latest_generation(spark, f"{tmp_dir}/out/map_join_job")).collect()
    assert sorted(r.value for r in joined) == ["1001\tapple\t2.5", "1001\tpear\t3", "1002\tnull\t4"]
