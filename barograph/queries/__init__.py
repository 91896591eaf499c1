"""Ready-made queries, each a function of a session and a folder of tables or a warehouse.

The folder is only read. A query that stores anything does so in a new warehouse inside the
cluster's shared folder, which makes it a full-size trial run of the job behind it.
"""
