"""Find trending topics and keywords in social posts with Apache Spark."""
