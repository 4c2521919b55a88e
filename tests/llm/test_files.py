"""Files in the folder that executors share."""

import pytest
from pyarrow import fs

from mercalake.llm.files import arrow_address, create_file, open_file


@pytest.mark.parametrize("location,known", [
    ("s3a://bucket/a b/x", "s3://bucket/a b/x"), ("s3n://bucket/x", "s3://bucket/x"), ("s3://bucket/s3a://x", "s3://bucket/s3a://x"),
    ("hdfs://host:8020/x", "hdfs://host:8020/x"), ("file:/tmp/x", "file:///tmp/x"), ("file:///tmp/x", "file:///tmp/x"), ("/tmp/x", "/tmp/x")])
def test_hadoop_locations_are_put_in_arrow_terms(location, known):
    assert arrow_address(location) == known


def test_object_stores_are_opened_by_their_hadoop_address():
    system, path = fs.FileSystem.from_uri(arrow_address("s3a://bucket/folder?region=eu-west-1"))
    assert (system.type_name, path) == ("s3", "bucket/folder")


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_files_are_read_back_by_the_address_they_were_given(tmp_path, scheme):
    address, stream = create_file(f"{scheme}{tmp_path}/new", "part", ".bin")
    with stream:
        stream.write(b"content")
    assert address.startswith(f"{scheme}{tmp_path}/new/part-") and open_file(address).read() == b"content"
