"""Test directory listing on remote storage, using a stub Hadoop file system."""

import tracemalloc

import pytest

from tests.support import write_files
from wordtide.filesystem import Location
from wordtide.sources.identity import identify_path

VAST = 500_000

# Serves local files under the `paged` scheme and rejects non-paginated listings. A directory named
# `vast` has synthetic entries and fails if the first is still referenced when the last is fetched.
PAGED_FILESYSTEM_SOURCE = """
import java.io.IOException;
import java.lang.ref.WeakReference;
import org.apache.hadoop.fs.*;

public class PagedStorage extends RawLocalFileSystem {
    public java.net.URI getUri() { return java.net.URI.create("paged:///"); }

    public FileStatus[] listStatus(Path folder) throws IOException {
        throw new IOException("listed whole");
    }

    public RemoteIterator listStatusIterator(Path folder) throws IOException {
        if (folder.getName().equals("locked")) throw new IOException("access denied");
        return new Entries(this, folder);
    }

    public static class Entries implements RemoteIterator {
        PagedStorage storage; Path folder; String[] names; int done, size; WeakReference first;

        Entries(PagedStorage storage, Path folder) {
            this.storage = storage;
            this.folder = folder;
            names = folder.getName().equals("vast") ? null : storage.pathToFile(folder).list();
            size = names == null ? VAST : names.length;
        }

        public boolean hasNext() { return done < size; }

        public Object next() throws IOException {
            if (names != null) return storage.getFileStatus(new Path(folder + "/" + names[done++]));
            Path file = new Path(folder, done + ".txt");
            FileStatus entry = new FileStatus(done, false, 1, 1, 7, file);
            if (done++ == 0) first = new WeakReference(entry);
            if (done == size) System.gc();
            if (done == size && first.get() != null) throw new IOException("held whole");
            return entry;
        }
    }
}""".replace("VAST", str(VAST))


@pytest.fixture(scope="module", autouse=True)
def paged_storage(spark):
    jvm = spark._jvm
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(PAGED_FILESYSTEM_SOURCE)
    hadoop_conf = jvm.org.apache.hadoop.conf.Configuration()
    hadoop_conf.setClassLoader(compiler.getClassLoader())
    hadoop_conf.set("fs.paged.impl", "PagedStorage")
    # Hadoop caches the FileSystem instance and reuses it for later lookups of this scheme.
    jvm.org.apache.hadoop.fs.FileSystem.get(jvm.java.net.URI("paged:///"), hadoop_conf)


@pytest.fixture
def arrow_reaches_it(monkeypatch):
    """Let Arrow access the same files through its own URI scheme, as with an object store."""
    monkeypatch.setattr(
        Location, "arrow_uri", lambda self: self.uri().replace("paged:", "file:")
    )


@pytest.mark.usefixtures("arrow_reaches_it")
def test_remote_input_fingerprint_depends_on_file_listing(spark, tmp_path):
    root = "paged:" + write_files(tmp_path, {"a/one": "x"})
    before = identify_path(spark, root)
    assert identify_path(spark, root) == before
    write_files(tmp_path, {"a/one": "longer"})
    assert identify_path(spark, root) != before
