"""Multi-step jobs that write: warehouse loads, weather reloads, exports, refreshes."""
