"""The jobs: staging, star schemas, loading, profiling, discovery and catalog analysis."""
