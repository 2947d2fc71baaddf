"""reelhouse: catalogue analytics and resumable product ingestion on Spark DataFrames."""
