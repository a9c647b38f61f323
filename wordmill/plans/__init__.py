"""The project's programs as end-to-end Spark jobs: discover stop words, build indexes."""
