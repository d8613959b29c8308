"""End-to-end jobs: read the inputs, run the analysis and write its outputs.

Every input may be a DataFrame or a path. Exports fail rather than overwrite existing files, so
each run needs its own output folder; jobs that maintain tables may be rerun on the same folder.
Each job also returns its main result.
"""
