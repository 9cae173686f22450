"""Individual load and report steps, each run in isolation over full tables.

Use these to debug a loaded or reported figure by inspecting one step's output on real data. They
call the same code as the jobs.
"""
