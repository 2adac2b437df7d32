-- An expression: the URL of an insert into the default table of the stand-in endpoint.
'http://store-a.example:8123/?query=INSERT%20INTO%20default.events_raw%20FORMAT%20JSONEachRow'
